"""revscope: edit-history analytics over revision dumps, built on Spark DataFrames.

Layout:

- ``revscope.sources``: dump scans, the one-pass record parser, count lists, report files.
- ``revscope.functions``: column expressions shared by the operators.
- ``revscope.operators``: ``DataFrame -> DataFrame`` operators (reports, rankings, checks).
- ``revscope.plans``: queries and jobs over a tables folder, with SQL statements of the results.
- ``revscope.streaming``: the same reports kept current as dump files land.
"""

__version__ = "0.1.0"
