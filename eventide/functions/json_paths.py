"""A table function for SQL that lists the paths of a JSON document."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from eventide.session import ship_package

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def json_paths(value: bytes | None) -> Iterator[tuple[str, str, int]]:
    """Path, type and number of occurrences of every value in a JSON document, at any depth.

    ``$`` is the document, ``.name`` a field and ``[]`` any element of an array.
    Of a repeated field name only the last counts. Null, bytes that are not
    UTF-8 and text that is not JSON give nothing.
    """
    try:
        # Numbers keep their kind only: nothing overflows, however long they are.
        document = json.loads(bytes(value).decode(), parse_constant=_reject, parse_int=lambda _: 0, parse_float=lambda _: 0.5)
    except (TypeError, ValueError, RecursionError):
        return
    found, waiting = Counter(), [("$", document)]
    while waiting:
        path, item = waiting.pop()
        found[path, _KINDS[type(item)]] += 1
        if isinstance(item, dict):
            waiting += [(f"{path}.{name}", v) for name, v in item.items()]
        elif isinstance(item, list):
            waiting += [(path + "[]", v) for v in item]
    for (path, kind), n in found.items():
        yield path.encode(errors="replace").decode(), kind, n


def register_json_paths(spark: SparkSession, name: str = "json_paths") -> None:
    """Let SQL call ``json_paths(value)`` in a lateral join; it returns ``path, type, n``."""
    ship_package(spark)

    @udtf(returnType="path string, type string, n long", useArrow=True)
    class JsonPaths:
        def eval(self, value):
            yield from json_paths(value)

    spark.udtf.register(name, JsonPaths)
