"""Batch jobs: the report job, the validation job, table loading and incremental upkeep.

Jobs take every location as an argument and overwrite what they own. Data a job stages for
itself goes under the session's checkpoint directory and is removed when the job ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators import articles, categories, editors, timeline
from revscope.plans import tables
from revscope.plans.reports import DAILY_EDITS_SQL, REPORT_CTES, TOP_ARTICLES_SQL, TOP_EDITORS_SQL
from revscope.plans.revisions import REVISIONS_CTE
from revscope.plans.validation import (
    READ_EXTERNAL_ARTICLE_COUNTS_SQL,
    READ_EXTERNAL_EDITOR_COUNTS_SQL,
    VALIDATE_ARTICLES_SQL,
    VALIDATE_EDITORS_SQL,
)
from revscope.sources.counts import (
    read_external_article_counts,
    read_external_editor_counts,
    read_saved_reports,
)
from revscope.sources.dump import (
    LOADED,
    QUARANTINED,
    REVISION_COLUMNS,
    judged_records,
    parse_revisions,
    read_dump_table,
    read_dump_text,
)
from revscope.sources.report_files import read_tuple_text, tuple_of, tuple_text, write_csv, write_tuple_text
from revscope.operators.validation import pair_counts, saved_report

_REPORT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({body})"
    for name, body in (
        ("editor_breadth_share", "SELECT 1"),
        ("top_categories", "SELECT * FROM per_category ORDER BY n_editors DESC, category LIMIT 20"),
        ("top_articles", "SELECT * FROM top_titles"),
        ("top_article_categories", "SELECT DISTINCT unnest(r.categories) FROM revisions r SEMI JOIN top_titles t ON r.title = t.title"),
        ("topic_daily_edits", "SELECT DISTINCT edit_date FROM revisions WHERE len(list_filter(categories, lambda c: contains(c, 'politic'))) > 0"),
        ("top_editors", "SELECT * FROM top_registered"),
        ("anonymous_share", "SELECT 1"),
        ("editor_activity_summary", "SELECT 1"),
        ("daily_edits", "SELECT DISTINCT edit_date FROM registered"),
        ("top_editor_daily_edits", "SELECT DISTINCT edit_date, editor FROM registered SEMI JOIN top_registered USING (editor)"),
    )
)
REVISION_REPORT_JOB_SQL = REPORT_CTES + _REPORT_COUNTS

REVISION_VALIDATION_JOB_SQL = f"""
SELECT 'validate_articles' AS report, count(*) AS n_rows FROM ({VALIDATE_ARTICLES_SQL})
UNION ALL
SELECT 'validate_editors' AS report, count(*) AS n_rows FROM ({VALIDATE_EDITORS_SQL})
"""

REPORT_VALIDATION_CHAIN_SQL = f"""
SELECT 'top_articles' AS report, title AS key, n_edits, external_value,
       '((' || title || ',' || external_value || '),(' || title || ',' || n_edits || '))' AS line
FROM ({TOP_ARTICLES_SQL}) JOIN ({READ_EXTERNAL_ARTICLE_COUNTS_SQL}) USING (title)
UNION ALL
SELECT 'top_editors', editor, n_edits, external_value,
       '((' || editor || ',' || n_edits || '),(' || editor || ',' || external_value || '))'
FROM ({TOP_EDITORS_SQL}) JOIN ({READ_EXTERNAL_EDITOR_COUNTS_SQL}) USING (editor)
"""

LOAD_REVISIONS_TABLE_SQL = REVISIONS_CTE + """
, loaded AS (SELECT source_file, count(*) AS n FROM revisions GROUP BY source_file)
SELECT d.source_file, count(*) AS n_records, CAST(coalesce(max(l.n), 0) AS BIGINT) AS n_loaded,
       count(*) - CAST(coalesce(max(l.n), 0) AS BIGINT) AS n_quarantined
FROM revision_dump d LEFT JOIN loaded l ON d.source_file = l.source_file
GROUP BY d.source_file
"""

MERGE_NEW_DUMP_FILES_SQL = REVISIONS_CTE + """
SELECT rev_id, article_id, title, edit_date, editor, is_anonymous, categories, source_file, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY landed_at DESC, source_file DESC) AS _rn
      FROM revisions WHERE rev_id IS NOT NULL)
WHERE _rn = 1
"""

INCREMENTAL_DAILY_EDITS_SQL = DAILY_EDITS_SQL

# Columns the ten reports read; the job stages only these.
REPORT_INPUT_COLUMNS = ("title", "edit_date", "editor", "is_anonymous", "categories")

TUPLE_REPORTS = (
    "editor_breadth_share",
    "top_categories",
    "top_articles",
    "top_article_categories",
    "topic_daily_edits",
    "top_editors",
)
CSV_REPORTS = ("anonymous_share", "editor_activity_summary", "daily_edits", "top_editor_daily_edits")

# Report writes the report job runs at the same time.
REPORT_WRITERS = 4

# Reports whose size is fixed (top-k or one row) are written as a single file.
_SMALL_REPORTS = {
    "editor_breadth_share", "top_categories", "top_articles", "top_editors",
    "anonymous_share", "editor_activity_summary",
}


# Reports over the editors' distinct categories, and reports over revisions.
_PAIR_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "editor_breadth_share": categories.editor_breadth_share,
    "top_categories": categories.top_categories,
}


def _report_builders() -> dict[str, Callable[[DataFrame], DataFrame]]:
    return {
        "top_articles": articles.top_articles,
        "top_article_categories": articles.top_article_categories,
        "topic_daily_edits": timeline.topic_daily_edits,
        "top_editors": editors.top_editors,
        "anonymous_share": editors.anonymous_share,
        "editor_activity_summary": lambda r: editors.editor_activity_summary(editors.edits_per_editor(r)),
        "daily_edits": timeline.daily_edits,
        "top_editor_daily_edits": timeline.top_editor_daily_edits,
    }


def read_dump(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """A dump location as records: a Parquet table of records, or raw dump text files."""
    if not tables.path_exists(spark, path):
        raise FileNotFoundError(f"dump input not found: {path}")
    if input_format == "parquet":
        return read_dump_table(spark, path)
    if input_format == "text":
        return read_dump_text(spark, path)
    raise ValueError(f"unknown dump format {input_format!r}; use 'parquet' or 'text'")


def _written_rows(spark: SparkSession, report: str, path: str) -> DataFrame:
    return spark.read.text(path).agg(F.count("*").alias("n_rows")).select(
        F.lit(report).alias("report"), "n_rows"
    )


def run_report_job(
    spark: SparkSession,
    dump_path: str,
    out_dir: str,
    *,
    input_format: str = "parquet",
) -> DataFrame:
    """Parse the dump once and write the ten edit-history reports under ``out_dir``.

    Malformed records are dropped by the parser before any report. The parsed columns the
    reports need are staged once as Parquet under the checkpoint directory, and so are the
    distinct (editor, category) pairs, which two reports share. Each of the ten writes scans a
    compact, column-pruned table instead of re-parsing the dump, and a lost executor costs a
    re-read rather than a re-parse. Six reports are written as
    ``(a,b)`` tuple lines and four as ``;`` text; every folder is overwritten. Returns one
    row per report with the number of lines read back from its folder.
    """
    dump = read_dump(spark, dump_path, input_format)
    staging = tables.fresh_folder(spark, "report-job")
    try:
        parse_revisions(dump).select(*REPORT_INPUT_COLUMNS).write.parquet(f"{staging}/revisions")
        revisions = spark.read.parquet(f"{staging}/revisions")
        categories.editor_category_pairs(revisions).write.parquet(f"{staging}/pairs")
        pairs = spark.read.parquet(f"{staging}/pairs")
        reports = {name: build(pairs) for name, build in _PAIR_REPORTS.items()}
        reports |= {name: build(revisions) for name, build in _report_builders().items()}
        out = out_dir.rstrip("/")

        def write(name: str) -> None:
            writer = write_tuple_text if name in TUPLE_REPORTS else write_csv
            writer(reports[name], f"{out}/{name}", partitions=1 if name in _SMALL_REPORTS else None)

        # The ten writes are independent jobs over the staged table; running a few at once
        # keeps the cluster busy while small reports finish their last stages.
        with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
            for done in [pool.submit(write, name) for name in TUPLE_REPORTS + CSV_REPORTS]:
                done.result()
    finally:
        tables.remove_own_folder(spark, staging)
    counts = [_written_rows(spark, name, f"{out}/{name}") for name in TUPLE_REPORTS + CSV_REPORTS]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _read_lines(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    if not tables.path_exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    if input_format == "parquet":
        return spark.read.parquet(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def run_validation_job(
    spark: SparkSession,
    external_articles_path: str,
    external_editors_path: str,
    report_lines_path: str,
    out_dir: str,
    *,
    input_format: str = "parquet",
) -> DataFrame:
    """Pair external counts with saved report counts and write both pairings.

    Short external lines and saved lines that do not parse are dropped by the readers.
    Article pairs are written as ``(run_id,(title,external),(title,ours))`` and editor pairs
    as ``(run_id,(editor,ours),(editor,external))``, overwriting. No verdict is computed.
    External lists may be Parquet tables with a ``line`` column or text files
    (``input_format="text"``); saved report lines are a table with ``run_id``, ``report`` and
    ``line``.
    """
    ext_articles = read_external_article_counts(_read_lines(spark, external_articles_path, input_format))
    ext_editors = read_external_editor_counts(_read_lines(spark, external_editors_path, input_format))
    lines = _read_lines(spark, report_lines_path, "parquet")
    saved = read_saved_reports(lines, keep=("run_id", "report"))
    article_pairs = pair_counts(ext_articles, saved_report(saved, "articles_by_edits", "title"), "title")
    editor_pairs = pair_counts(saved_report(saved, "editors_by_edits", "editor"), ext_editors, "editor")
    out = out_dir.rstrip("/")
    c = F.col
    run = c("run_id").cast("string")
    article_line = tuple_of(run, tuple_text(c("title"), c("external_value")), tuple_text(c("title"), c("n_edits")))
    editor_line = tuple_of(run, tuple_text(c("editor"), c("n_edits")), tuple_text(c("editor"), c("external_value")))
    write_tuple_text(article_pairs, f"{out}/validate_articles", line=article_line)
    write_tuple_text(editor_pairs, f"{out}/validate_editors", line=editor_line)
    return _written_rows(spark, "validate_articles", f"{out}/validate_articles").unionByName(
        _written_rows(spark, "validate_editors", f"{out}/validate_editors")
    )


def validate_saved_reports(
    spark: SparkSession, reports_dir: str, external_articles: DataFrame, external_editors: DataFrame, out_dir: str
) -> DataFrame:
    """Pair the counts that the report job saved under ``reports_dir`` with external ones.

    The saved ``(key,count)`` text is the only source of our counts. Pairings are written as
    ``((title,external),(title,ours))`` and ``((editor,ours),(editor,external))`` lines,
    overwriting, and returned with their ``line``.
    """
    out, c = out_dir.rstrip("/"), F.col
    ours, theirs = tuple_text(c("key"), c("n_edits")), tuple_text(c("key"), c("external_value"))
    pairings = []
    for report, external, line in (
        ("top_articles", read_external_article_counts(external_articles), tuple_of(theirs, ours)),
        ("top_editors", read_external_editor_counts(external_editors), tuple_of(ours, theirs)),
    ):
        saved = read_tuple_text(spark, f"{reports_dir.rstrip('/')}/{report}", "key", "n_edits")
        pairs = pair_counts(saved, external.toDF("key", "external_value"), "key").select(
            F.lit(report).alias("report"), "key", "n_edits", "external_value", line.alias("line")
        )
        write_tuple_text(pairs, f"{out}/{report}", line=c("line"))
        pairings.append(pairs)
    return pairings[0].unionByName(pairings[1])


def write_revisions_table(spark: SparkSession, dump: DataFrame, path: str) -> DataFrame:
    """Load the dump in one pass: typed revisions and malformed records, each in a table of its own.

    The tables lie side by side under ``path``, which is overwritten; ``read_loaded`` and
    ``read_quarantine`` read them. Every row keeps its ``source_file`` and landing time.
    Returns the records of each file and what became of them, as counted in the tables.
    """
    judged_records(dump).write.mode("overwrite").partitionBy("outcome").parquet(path)
    return (
        spark.read.parquet(path)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("outcome") == LOADED).alias("n_loaded"),
            F.count_if(F.col("outcome") == QUARANTINED).alias("n_quarantined"),
        )
    )


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The revisions that ``write_revisions_table`` loaded, with their ``source_file``."""
    return spark.read.parquet(path).where(F.col("outcome") == LOADED).select(*REVISION_COLUMNS, "source_file")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The malformed records that ``write_revisions_table`` set aside, unchanged."""
    return (
        spark.read.parquet(path)
        .where(F.col("outcome") == QUARANTINED)
        .select("source_file", "landed_at", "record", "n_header_tokens")
    )


# --- Revisions table kept current by revision id -------------------------------------------

MERGED_COLUMNS = (
    "rev_id", "article_id", "title", "edit_date", "editor", "is_anonymous", "categories",
    "source_file", "landed_at",
)


MERGED_SCHEMA = (
    "rev_id bigint, article_id bigint, title string, edit_date date, editor string, is_anonymous boolean, "
    "categories array<string>, source_file string, landed_at timestamp_ntz"
)

# Revision ids that differ above this bit lie in different parts of the table, so a part holds
# at most about a million revisions.
PART_BITS = 20

# A commit lists the table's parts, each with the version that wrote it, and the files applied.
COMMIT_SCHEMA = "part bigint, version bigint, source_file string"


def _latest_version(spark: SparkSession, folder: str) -> int | None:
    """The newest committed version under ``folder``, if any."""
    commits = tables.matching_paths(spark, f"{folder}/version=*/_SUCCESS")
    return max((int(path.rsplit("/", 2)[1].split("=", 1)[1]) for path in commits), default=None)


def _moment(time) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def _of_new_files(dump: DataFrame, done: DataFrame) -> DataFrame:
    """Rows of the files not in ``done``.

    The earliest landing time among them lets the scan skip what landed before. ``done`` has
    one short row per delivered file, so it is small enough to broadcast.
    """
    done = F.broadcast(done.select("source_file").distinct())
    new = dump.select("source_file", "landed_at").distinct().join(done, "source_file", "left_anti")
    since = new.agg(F.min("landed_at")).first()[0]
    if since is None:
        return dump.where(F.lit(False))
    return dump.where(F.col("landed_at") >= _moment(since)).join(done, "source_file", "left_anti")


def _as_files_land(dump: DataFrame, runs: int = 3) -> list[DataFrame]:
    """The dump as it stood at ``runs`` moments, each with more landed files than the last."""
    landed = [row.landed_at for row in dump.select("landed_at").distinct().orderBy("landed_at").collect()]
    moments = sorted({landed[(len(landed) * k - 1) // runs] for k in range(1, runs + 1)}) if landed else []
    return [dump.where(F.col("landed_at") <= _moment(time)) for time in moments] or [dump]


def _last_rows(deliveries: DataFrame) -> DataFrame:
    payload = F.struct(*[c for c in MERGED_COLUMNS if c != "rev_id"])
    last = F.max_by(payload, F.struct("landed_at", "source_file")).alias("_row")
    return deliveries.groupBy("part", "rev_id").agg(last).select("part", "rev_id", "_row.*")


def _part_path(table_dir: str, part: int, version: int) -> str:
    return f"{table_dir}/data/version={version}/part={part}"


def _commit(spark: SparkSession, table_dir: str, version: int | None) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_dir}/commits/version={version}")


def _commit_parts(kept: DataFrame, written: DataFrame, files: DataFrame, path: str) -> None:
    """Make the new state of the table count: one small file, complete or absent."""
    commit = kept.unionByName(written, allowMissingColumns=True).unionByName(files, allowMissingColumns=True)
    commit.repartition(1).write.mode("overwrite").parquet(path)


def _current_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the table's parts: one for each million revision ids."""
    commit = _commit(spark, table_dir, _latest_version(spark, f"{table_dir}/commits"))
    return [_part_path(table_dir, row.part, row.version) for row in commit.where("part IS NOT NULL").collect()]


def read_merged(spark: SparkSession, table_dir: str, parts: list[str] | None = None) -> DataFrame:
    """The revisions table that ``merge_dump_files`` keeps, as of its newest commit."""
    parts = _current_parts(spark, table_dir.rstrip("/")) if parts is None else parts
    if not parts:
        return spark.createDataFrame([], MERGED_SCHEMA)
    return spark.read.schema(MERGED_SCHEMA).parquet(*parts)


def outdated_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders that no reader of the newest commit needs; remove them once no older reader runs."""
    table_dir = table_dir.rstrip("/")
    current = {path.split("/data/")[1] for path in _current_parts(spark, table_dir)}
    found = tables.matching_paths(spark, f"{table_dir}/data/version=*/part=*")
    return [path for path in found if path.split("/data/")[1] not in current]


def merge_dump_files(spark: SparkSession, dump: DataFrame, table_dir: str) -> DataFrame:
    """Upsert the dump's well-formed records by ``rev_id`` into a Parquet table; return the table.

    Deliveries are ordered by (``landed_at``, ``source_file``) and the last one of each
    revision wins, both inside the new files and against the table. New revisions have new
    ids, so a merge reads and rewrites only the parts whose ids its files deliver. One commit
    then names the parts that count from now on and the files applied: a run that stops before
    it changes nothing, and a file applied again is skipped. Replaced parts stay on disk for
    running readers (``outdated_parts``).
    """
    table_dir = table_dir.rstrip("/")
    current = _latest_version(spark, f"{table_dir}/commits")
    version = 0 if current is None else current + 1
    commit = _commit(spark, table_dir, current)
    new = _of_new_files(dump, commit.where("source_file IS NOT NULL"))
    if current is not None and new.isEmpty():
        return read_merged(spark, table_dir)
    part = F.shiftright("rev_id", PART_BITS).alias("part")
    parsed = parse_revisions(new, carry=("source_file", "landed_at")).where(F.col("rev_id").isNotNull())
    arrived = tables.staged(_last_rows(parsed.select(*MERGED_COLUMNS, part)), "arrived-revisions")
    touched = arrived.select("part").distinct()
    replaced = commit.where("part IS NOT NULL").join(touched, "part", "left_semi").collect()
    existing = read_merged(spark, table_dir, [_part_path(table_dir, row.part, row.version) for row in replaced])
    rows = arrived.unionByName(existing.select("*", part)).repartition("part")
    _last_rows(rows).write.mode("overwrite").partitionBy("part").parquet(f"{table_dir}/data/version={version}")
    kept = commit.join(touched, "part", "left_anti")
    files = new.select("source_file").distinct()
    _commit_parts(kept, touched.withColumn("version", F.lit(version)), files, f"{table_dir}/commits/version={version}")
    return read_merged(spark, table_dir)


def merge_new_dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revisions-by-id table in a fresh folder, merged several times while dump files land."""
    table_dir = tables.fresh_folder(spark, "revisions_by_id")
    return [merge_dump_files(spark, landed, table_dir) for landed in _as_files_land(tables.dump(spark, tables_dir))][-1]


# --- Daily registered edits, maintained file by file ----------------------------------------


def update_daily_edits(spark: SparkSession, dump: DataFrame, state_dir: str) -> DataFrame:
    """Count registered edits per day for dump files not yet counted; return the daily table.

    The state folder holds per-file daily counts in batch folders. A run counts only the
    files absent from them, writes the batch to a staging folder and renames it into place,
    so a stopped run leaves either a whole batch or nothing and a restart neither skips nor
    double-counts a file. Files with no registered edits leave a marker row so they are not
    counted again. The daily table is rewritten after every run.
    """
    state = state_dir.rstrip("/")
    counted_path = f"{state}/counted"
    if tables.path_exists(spark, f"{counted_path}/batch=*/_SUCCESS"):
        done = spark.read.parquet(counted_path).select("source_file").distinct()
        new_rows = _of_new_files(dump, done)
    else:
        new_rows = dump
    revisions = parse_revisions(new_rows, carry=("source_file",))
    per_file_day = (
        revisions.where(~F.col("is_anonymous"))
        .groupBy("source_file", "edit_date")
        .agg(F.count("*").alias("n_edits"))
    )
    markers = new_rows.select("source_file").distinct().select(
        "source_file", F.lit(None).cast("date").alias("edit_date"), F.lit(0).cast("bigint").alias("n_edits")
    )
    batch = per_file_day.unionByName(markers)
    staging = f"{state}/_staging/{uuid.uuid4().hex}"
    batch.write.parquet(staging)
    target = f"{counted_path}/batch={uuid.uuid4().hex}"
    if not tables.rename_folder(spark, staging, target):
        raise OSError(f"could not move counted batch {staging} to {target}; its files stay uncounted")
    daily = (
        spark.read.parquet(counted_path)
        .groupBy("edit_date")
        .agg(F.sum("n_edits").cast("bigint").alias("n_edits"))
        .where(F.col("n_edits") > 0)
    )
    daily.write.mode("overwrite").parquet(f"{state}/daily")
    return spark.read.parquet(f"{state}/daily")


def incremental_daily_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily registered edits from a fresh state folder, updated several times while dump files land."""
    state_dir = tables.fresh_folder(spark, "incremental_daily_edits")
    return [update_daily_edits(spark, landed, state_dir) for landed in _as_files_land(tables.dump(spark, tables_dir))][-1]


def revision_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report job over the tables folder's dump, written to a fresh output folder."""
    out = tables.fresh_folder(spark, "revision_report_job")
    return run_report_job(spark, tables.table_path(tables_dir, tables.DUMP), out)


def revision_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation job over the tables folder's lists, written to a fresh output folder."""
    out = tables.fresh_folder(spark, "revision_validation_job")
    return run_validation_job(
        spark,
        tables.table_path(tables_dir, tables.EXTERNAL_ARTICLES),
        tables.table_path(tables_dir, tables.EXTERNAL_EDITORS),
        tables.table_path(tables_dir, tables.REPORT_LINES),
        out,
    )


def report_validation_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report job, then external counts paired with the text it saved, in fresh folders."""
    out = tables.fresh_folder(spark, "report_validation_chain")
    run_report_job(spark, tables.table_path(tables_dir, tables.DUMP), f"{out}/reports")
    lists = [tables.load(spark, tables_dir, name) for name in (tables.EXTERNAL_ARTICLES, tables.EXTERNAL_EDITORS)]
    return validate_saved_reports(spark, f"{out}/reports", *lists, f"{out}/pairings")


def load_revisions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the tables folder's dump into fresh revisions and quarantine tables."""
    return write_revisions_table(
        spark, tables.dump(spark, tables_dir), tables.fresh_folder(spark, "load_revisions_table")
    )


__all__ = [
    "incremental_daily_edits",
    "load_revisions_table",
    "merge_dump_files",
    "merge_new_dump_files",
    "outdated_parts",
    "read_dump",
    "read_loaded",
    "read_merged",
    "read_quarantine",
    "report_validation_chain",
    "revision_report_job",
    "revision_validation_job",
    "run_report_job",
    "run_validation_job",
    "update_daily_edits",
    "validate_saved_reports",
    "write_revisions_table",
]
