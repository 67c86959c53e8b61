"""Editor and category operators over parsed revisions.

Every operator here counts distinct editors or categories, never edits, and includes
anonymous editors. They start from the distinct (editor, category) pairs, which shrink the
data before any per-category or per-editor shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.ranking import TOP_K, top_k
from revscope.operators.tokens import each_token

# Editors with at most this many distinct categories are "narrow".
BREADTH_THRESHOLD = 3


def editor_category_pairs(revisions: DataFrame) -> DataFrame:
    """Distinct (editor, category) pairs over every category of every revision.

    The distinct is a partial aggregate on each task before the shuffle, so repeated
    revisions of a busy editor collapse early.
    """
    return each_token(revisions, ["editor"], "categories", "category").distinct()


def categories_per_editor(pairs: DataFrame) -> DataFrame:
    """``editor, n_categories`` for every editor with at least one category."""
    return pairs.groupBy("editor").agg(F.count("*").alias("n_categories"))


def editors_per_category(pairs: DataFrame) -> DataFrame:
    """``category, n_editors``: distinct editors per category, anonymous included."""
    return pairs.groupBy("category").agg(F.count("*").alias("n_editors"))


def top_categories(pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` categories with the most distinct editors."""
    return top_k(editors_per_category(pairs), "n_editors", "category", k)


def editor_breadth_share(pairs: DataFrame, threshold: int = BREADTH_THRESHOLD) -> DataFrame:
    """Share of editors with at most ``threshold`` categories, and its complement.

    One row; both shares are NULL when no editor has a category.
    """
    per_editor = categories_per_editor(pairs)
    narrow = F.try_divide(
        F.count_if(F.col("n_categories") <= threshold).cast("double"), F.count("*").cast("double")
    )
    return per_editor.agg(narrow.alias("narrow_share")).select(
        "narrow_share", (F.lit(1.0) - F.col("narrow_share")).alias("broad_share")
    )


def editor_category_lists(pairs: DataFrame) -> DataFrame:
    """Each editor's distinct categories, sorted in binary order and joined with spaces."""
    return pairs.groupBy("editor").agg(
        F.array_join(F.sort_array(F.collect_list("category")), " ").alias("categories")
    )
