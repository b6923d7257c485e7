"""Running a caller's own Python logic across a table.

Built-in operators use native columns. These hooks let a caller plug in
their own functions while Spark still partitions and shuffles the work. All
of them move data to Python in Arrow batches, never row by row through the
JVM, and none gathers a table, a group or a partition on the driver.

* ``map_column`` / ``filter_rows`` / ``key_by``: a one-to-one function, a
  predicate or a key extractor over pandas Series (a vectorized UDF).
* ``flat_map``: a one-to-many function, applied per batch with ``mapInPandas``.
* ``reduce_values``: an associative binary function; each partition reduces
  its own values, then the per-partition partials (one row per partition)
  are reduced once more.
* ``window_aggregate``: a mergeable aggregate (create, add, merge, result);
  accumulators are built per input partition and window, then merged per
  window, the map-side combine of a built-in aggregate.

Ordered per-key logic with state and timers runs over streams; see
``eventide.streaming.keyed``.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from eventide.session import ship_package


def map_column(df: DataFrame, fn: Callable[..., pd.Series], cols: Sequence[str], return_type: DataType | str,
               out: str) -> DataFrame:
    """Add ``out = fn(*series)``; ``fn`` maps pandas Series of ``cols`` to one Series."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], cols: Sequence[str]) -> DataFrame:
    """Keep rows where ``predicate(*series)`` is true."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(predicate, returnType="boolean")
    return df.where(udf(*[F.col(c) for c in cols]))


def key_by(df: DataFrame, key_fn: Callable[..., pd.Series], cols: Sequence[str], return_type: DataType | str,
           out: str = "key") -> DataFrame:
    """Add a key column computed by the caller, ready for ``groupBy(out)`` or a join."""
    return map_column(df, key_fn, cols, return_type, out)


def flat_map(df: DataFrame, fn: Callable[[dict[str, Any]], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Apply a one-to-many function to every row.

    ``fn`` takes a row as a dict and yields output tuples matching
    ``schema``. Rows are handed over in Arrow batches, one batch at a time.
    """
    ship_package(df.sparkSession)
    out_schema = schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = None
        for batch in batches:
            rows: list[tuple] = []
            for record in batch.to_dict("records"):
                rows.extend(fn(record))
            if names is None:
                names = _field_names(out_schema)
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(run, schema)


def _field_names(schema: StructType | str) -> list[str]:
    if isinstance(schema, StructType):
        return schema.names
    return [part.strip().split()[0].strip("`") for part in _split_ddl(schema)]


def _split_ddl(ddl: str) -> list[str]:
    """Split a DDL field list at top-level commas."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur))
    return parts


def reduce_values(df: DataFrame, column: str, fn: Callable[[Any, Any], Any], return_type: str) -> DataFrame:
    """Reduce the non-null values of ``column`` with an associative ``fn``.

    Returns one row ``result`` or, for an empty input, no row. Each task
    reduces its partition; the second step sees one partial per partition.
    """
    ship_package(df.sparkSession)
    schema = f"result {return_type}"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc, seen = None, False
        for batch in batches:
            values = batch[column].dropna().tolist()
            if not values:
                continue
            part = functools.reduce(fn, values)
            acc = part if not seen else fn(acc, part)
            seen = True
        if seen:
            yield pd.DataFrame({"result": [acc]})

    partials = df.select(column).mapInPandas(partial, schema)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vals: list[Any] = []
        for batch in batches:
            vals.extend(batch["result"].tolist())
        if vals:
            yield pd.DataFrame({"result": [functools.reduce(fn, vals)]})

    # A shuffle, unlike coalesce, leaves the scan and the partial step in parallel.
    return partials.repartition(1).mapInPandas(final, schema)


@dataclass
class Aggregate:
    """A mergeable aggregate supplied by the caller.

    ``create()`` returns an empty accumulator, ``add(acc, row)`` folds in one
    row (a dict), ``merge(a, b)`` combines two accumulators and
    ``result(acc)`` turns one into a tuple matching the output fields.
    Accumulators must be picklable.
    """

    create: Callable[[], Any]
    add: Callable[[Any, dict[str, Any]], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]


def window_aggregate(
    df: DataFrame,
    window_col: str,
    agg: Aggregate,
    result_schema: str,
    group_cols: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Run ``agg`` over each group of ``(window_col, *group_cols)``.

    Step one folds rows into one accumulator per group within each
    partition, streaming over Arrow batches. Step two merges the partials of
    each group after a shuffle; a group receives at most one partial per
    partition, so a hot window never gathers its rows in one task.
    Output: the group columns, then the fields of ``result_schema``.

    With ``order``, rows are added and partials merged in the order of these
    columns: partitions then hold successive ranges of the groups' rows, and a
    hot group is spread over several. Without it, rows and partials come in
    any order, so the aggregate must not depend on it.
    """
    ship_package(df.sparkSession)
    keys = [window_col, *group_cols]
    key_types = dict(df.dtypes)
    key_ddl = ", ".join(f"`{k}` {key_types[k]}" for k in keys)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for batch in batches:
            for record in batch.to_dict("records"):
                k = tuple(record[c] for c in keys)
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, record)
        if accs:
            at = TaskContext.get().partitionId()
            rows = [(*k, at, pickle.dumps(v)) for k, v in accs.items()]
            yield pd.DataFrame.from_records(rows, columns=[*keys, "_at", "_acc"])

    if order:
        df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    partials = df.mapInPandas(fold, f"{key_ddl}, _at int, _acc binary")
    out_names = _field_names(result_schema)

    def merge(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        accs = [pickle.loads(b) for b in pdf.sort_values("_at")["_acc"]]
        total = functools.reduce(agg.merge, accs)
        return pd.DataFrame.from_records([(*key, *agg.result(total))], columns=[*keys, *out_names])

    return partials.groupBy(*keys).applyInPandas(merge, f"{key_ddl}, {result_schema}")
