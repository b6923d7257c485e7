"""Helpers for streaming tests: feed a table to a folder in ordered chunks."""

import os

import pyarrow as pa
import pyarrow.parquet as pq


def feed(spark, df, folder, chunks, order, start=0):
    """Write ``df`` sorted by ``order`` as ``chunks`` Parquet files named in that order."""
    os.makedirs(folder, exist_ok=True)
    pdf = df.toPandas().sort_values(order, kind="stable").reset_index(drop=True)
    size = max(1, -(-len(pdf) // chunks))
    schema = _arrow_schema(df)
    names = []
    for i in range(chunks):
        part = pdf.iloc[i * size:(i + 1) * size]
        name = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), name)
        os.utime(name, (1_700_000_000 + start + i, 1_700_000_000 + start + i))
        names.append(name)
    return names


def _arrow_schema(df):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.schema)


def run(query, timeout=120):
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
        raise AssertionError("streaming query did not finish")
    if query.exception():
        raise query.exception()


def hold(files, folder):
    """Move files out of a source folder, to be released later as new arrivals."""
    os.makedirs(folder, exist_ok=True)
    moved = []
    for f in files:
        target = os.path.join(folder, os.path.basename(f))
        os.rename(f, target)
        moved.append(target)
    return moved


def release(files, folder):
    """Move held files back into the source folder."""
    for f in files:
        os.rename(f, os.path.join(folder, os.path.basename(f)))
