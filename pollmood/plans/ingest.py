"""Ingestion (stage 1): load CSV files from the landing folder into typed raw tables."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood.execution import run_concurrently
from pollmood.operators.frames import union_tables
from pollmood.operators.joins import lookup_join
from pollmood.plans import names
from pollmood.sources.catalog import Namespace
from pollmood.sources.csv_files import APPROVAL_CSV, COMMENTS_CSV, POSTS_CSV
from pollmood.sources.csv_records import get_valid_records, get_rejected_records
from pollmood.sources.landing import LandingFolder
from pollmood.sources.scratch import ScratchTable

RAW_LAYOUTS = {
    names.RAW_POSTS: POSTS_CSV,
    names.RAW_COMMENTS: COMMENTS_CSV,
    names.RAW_APPROVAL: APPROVAL_CSV,
}

_RECORD_KEY = ["file_path", "record_no"]


def load_delivery(
    landing: LandingFolder, namespace: Namespace, raw_table: str, append: bool = False
) -> None:
    """Load the files for one raw table, routing rejected files and records to its quarantine table.

    Both tables are overwritten by default. With `append`, records already loaded (by file path and record number)
    are skipped, so the load can be retried after an interruption at any point.
    """
    layout = RAW_LAYOUTS[raw_table]
    files = landing.files.filter(landing.is_delivery(F.col("file_path"), layout))

    def write_records(df: DataFrame, table: str) -> None:
        if append and namespace.has(table):
            existing_keys = lookup_join(
                namespace.read_table(table).select(_RECORD_KEY),
                files,
                ["file_path"],
                "left_semi",
            )
            namespace.append_table(
                df.join(existing_keys, _RECORD_KEY, "left_anti"), table
            )
        else:
            namespace.overwrite_table(df, table)

    with ScratchTable(landing.records(layout)) as parsed:
        skipped_files = landing.passed_over(
            layout, parsed.filter(F.col("record_no") == 0)
        )
        run_concurrently(
            namespace.spark,
            partial(write_records, get_valid_records(parsed), raw_table),
            partial(
                write_records,
                union_tables(get_rejected_records(parsed), skipped_files),
                names.quarantine_table_name(raw_table),
            ),
        )


def _build_manifest(landing: LandingFolder, namespace: Namespace) -> DataFrame:
    file_path = F.col("file_path")
    status = F.col("status")
    events = union_tables(
        landing.files,
        *(
            namespace.read_table(table).select(file_path, F.lit("ok").alias("status"))
            for table in RAW_LAYOUTS
        ),
        *(
            namespace.read_table(names.quarantine_table_name(table)).select(
                file_path, status
            )
            for table in RAW_LAYOUTS
        ),
    )
    matches_layout = reduce(
        or_, (landing.is_delivery(file_path, layout) for layout in RAW_LAYOUTS.values())
    )
    is_file_error = status.isin("bad_header", "hidden_name")
    return events.groupBy(file_path).agg(
        F.coalesce(
            F.when(~matches_layout, "ignored"),
            F.max(F.when(is_file_error, status)),
            F.lit("loaded"),
        ).alias("status"),
        F.count_if(status == "ok").alias("n_loaded"),
        F.count_if((status != "ok") & ~is_file_error).alias("n_rejected"),
    )


def ingest_raw_tables(landing: LandingFolder, namespace: Namespace) -> DataFrame:
    """Overwrite the three raw tables and their quarantine tables, then write and return the manifest.

    The manifest lists every file as 'loaded', 'bad_header', 'hidden_name' or 'ignored'. Its counts are computed
    from the written tables.
    """
    run_concurrently(
        namespace.spark,
        *(partial(load_delivery, landing, namespace, table) for table in RAW_LAYOUTS),
    )
    return namespace.overwrite_table(
        _build_manifest(landing, namespace), names.INGEST_MANIFEST
    )
