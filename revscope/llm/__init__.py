"""Training-data preparation: scoring, deduplicating, cleaning and mixing text documents.

Each module holds one operator over DataFrames of documents, and the query that applies it
to a folder of tables. Operators keep every column they do not define.
"""
