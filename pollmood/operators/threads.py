"""Flatten arbitrarily nested reply trees into comment records.

Spark has no recursive type, and exploding one level per pass would reparse a deep reply once per ancestor. Instead,
each thread is traversed once with `mapInArrow`, inside the task that scanned it and without a shuffle.
"""

import json
import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pollmood import schemas
from pollmood.functions.dates import from_epoch_seconds
from pollmood.operators.posts import FORUM_URL

_REQUIRED_FIELDS = {
    "status": pa.string(),
    "bfs_rank": pa.int32(),
    "comment_id": pa.string(),
    "parent_id": pa.string(),
    "created_utc": pa.float64(),
}
_NODES_PER_BATCH = 10_000
_YEAR_1 = -62_135_596_800
_YEAR_10000 = 253_402_300_800
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


def _to_text(value: object) -> str | None:
    if isinstance(value, str):
        return value if value.isascii() else _LONE_SURROGATE.sub("\ufffd", value)
    return None if value is None else json.dumps(value)


def _to_integer(value: object, bits: int) -> int | None:
    in_range = type(value) in (int, float) and -(1 << bits - 1) <= value < 1 << bits - 1
    return int(value) if in_range and value == int(value) else None


def _to_epoch_seconds(value: object) -> float | None:
    return (
        float(value)
        if type(value) in (int, float) and _YEAR_1 <= value < _YEAR_10000
        else None
    )


# Optional comment fields, mapped to their Arrow type and converter.
_OPTIONAL_FIELDS: dict[str, tuple[pa.DataType, Callable]] = {
    "author": (pa.string(), _to_text),
    "score": (pa.int64(), partial(_to_integer, bits=64)),
    "body": (pa.string(), _to_text),
    "permalink": (pa.string(), _to_text),
    "depth": (pa.int32(), partial(_to_integer, bits=32)),
}
OPTIONAL_FIELD_NAMES = tuple(_OPTIONAL_FIELDS)


def _parse_json(text: str, nested_values: deque) -> object:
    """Parse JSON, replacing each `NaN` placeholder with the next nested value. Reject extra ones as invalid JSON."""

    def resolve_placeholder(constant: str) -> object:
        if not nested_values:
            raise ValueError(f"{constant} is not JSON")
        return nested_values.popleft()

    return json.loads(text, parse_constant=resolve_placeholder)


def _parse_json_iteratively(text: str) -> object:
    """Parse JSON without recursion by parsing each array or object at its closing bracket, innermost first."""
    stack, offset = [([], deque())], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1][0].append(text[offset : token.start()] + " NaN ")
            stack.append(([], deque()))
            offset = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            parts, nested_values = stack.pop()
            stack[-1][1].append(
                _parse_json("".join(parts) + text[offset : token.end()], nested_values)
            )
            offset = token.end()
    parts, nested_values = stack.pop()
    return _parse_json("".join(parts) + text[offset:], nested_values)


def _parse_thread(text: str) -> object:
    try:
        return _parse_json(text, deque())
    except RecursionError:
        return _parse_json_iteratively(text)


def _traverse_breadth_first(
    thread_json: str | None, limit: int | None, details: Sequence[str]
) -> Iterator[tuple]:
    """Yield each comment's fields in breadth-first order, or a single error row if the thread is malformed."""
    try:
        roots = _parse_thread(thread_json or "")
    except ValueError:
        roots = None
    if not isinstance(roots, list):
        yield (
            "unreadable_thread",
            *[None] * (len(_REQUIRED_FIELDS) + len(details) - 1),
        )
        return
    converters = [(name, _OPTIONAL_FIELDS[name][1]) for name in details]
    queue, rank = deque(roots), 0
    while queue and (limit is None or rank < limit):
        node = queue.popleft()
        if not isinstance(node, dict) or node.get("kind") != "comment":
            continue
        if isinstance(node.get("replies"), list):
            queue.extend(node["replies"])
        required_values = (
            _to_text(node.get("comment_id")),
            _to_text(node.get("parent_id")),
            _to_epoch_seconds(node.get("created_utc")),
        )
        rank += None not in required_values
        status_and_rank = (
            ("unreadable_comment", None) if None in required_values else ("ok", rank)
        )
        yield (
            *status_and_rank,
            *required_values,
            *[convert(node.get(name)) for name, convert in converters],
        )


def _node_type(details: Sequence[str]) -> pa.StructType:
    return pa.struct(
        _REQUIRED_FIELDS | {name: _OPTIONAL_FIELDS[name][0] for name in details}
    )


def _flatten_batches(
    details: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    node_type = _node_type(details)
    for batch in batches:
        passthrough = batch.drop_columns(["_json", "_limit"])
        threads = enumerate(
            zip(batch["_json"], batch["_limit"].to_pylist(), strict=True)
        )
        indexed_nodes = (
            (index, node)
            for index, (text, limit) in threads
            for node in _traverse_breadth_first(text.as_py(), limit, details)
        )
        while chunk := list(islice(indexed_nodes, _NODES_PER_BATCH)):
            row_indices, nodes = zip(*chunk, strict=True)
            columns = (
                passthrough.take(pa.array(row_indices)).columns
                + pa.array(nodes, node_type).flatten()
            )
            yield pa.record_batch(
                columns, names=passthrough.schema.names + node_type.names
            )


def normalize_comments(raw_comments: DataFrame, base_url: str = FORUM_URL) -> DataFrame:
    """Convert epoch seconds to timestamps, make permalinks absolute, default null depths to 0 and add `is_root`."""
    column_exprs = {
        "created_utc": from_epoch_seconds(F.col("created_utc")),
        "permalink": F.concat(F.lit(base_url), "permalink"),
        "depth": F.coalesce("depth", F.lit(0)),
    }
    applicable_exprs = {
        name: value
        for name, value in column_exprs.items()
        if name in raw_comments.columns
    }
    return raw_comments.withColumns(
        applicable_exprs
        | {"is_root": F.col("parent_id").startswith(schemas.POST_PREFIX)}
    )


def parse_thread_nodes(
    threads: DataFrame,
    json_column: str = "comments_json",
    limit: Column | int | None = None,
    details: Sequence[str] = OPTIONAL_FIELD_NAMES,
) -> DataFrame:
    """Return one row per raw comment node with the thread's other columns, skipping placeholders and their contents.

    `status` is 'ok', 'unreadable_comment' for a node missing an ID, a parent or a numeric timestamp (its replies are
    still parsed), or 'unreadable_thread' for the single row emitted when a thread is not a JSON array. `bfs_rank`
    numbers a thread's 'ok' rows from 1, by depth and then document order. Traversal stops when the rank reaches
    `limit`; null means no limit. Only the optional fields listed in `details` are read.
    """
    input_df = threads.withColumn(
        "_limit", F.lit(limit).cast("long")
    ).withColumnRenamed(json_column, "_json")
    schema = StructType(
        [
            *threads.drop(json_column).schema,
            *from_arrow_schema(pa.schema(_node_type(details))),
        ]
    )
    return input_df.mapInArrow(partial(_flatten_batches, details), schema)


def extract_valid_comments(nodes: DataFrame, base_url: str = FORUM_URL) -> DataFrame:
    """Return the valid rows from `parse_thread_nodes` as normalized comments, with any extra columns last."""
    comments = normalize_comments(
        nodes.where(F.col("status") == "ok").drop("status"), base_url
    )
    comment_columns = [
        name for name in schemas.COMMENT.names if name in comments.columns
    ]
    return comments.select(*dict.fromkeys([*comment_columns, *comments.columns]))


def filter_invalid_nodes(nodes: DataFrame) -> DataFrame:
    """Return the malformed threads and comments from `parse_thread_nodes`."""
    return nodes.where(F.col("status") != "ok").select(
        "post_id", "status", "comment_id", "parent_id"
    )


def flatten_threads(
    threads: DataFrame, json_column: str = "comments_json", base_url: str = FORUM_URL
) -> DataFrame:
    """Flatten each thread into one comment record per valid node, with its breadth-first rank."""
    return extract_valid_comments(parse_thread_nodes(threads, json_column), base_url)


def limit_comments_per_post(
    threads: DataFrame,
    limit: Column | int | None,
    details: Sequence[str] = OPTIONAL_FIELD_NAMES,
) -> DataFrame:
    """Return the first `limit` comments of each thread in breadth-first order, or all of them if `limit` is null."""
    return extract_valid_comments(
        parse_thread_nodes(threads, limit=limit, details=details)
    )
