"""The structure of JSON texts that no schema describes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

TYPES = {dict: "object", list: "array", str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are only told apart, so their digits aren't converted, however many there are.
_DECODER = json.JSONDecoder(parse_int=lambda digits: 0, parse_float=lambda digits: 0.0, parse_constant=_no_constant)


def paths(text: str | None) -> Counter:
    """How often each (path, type) occurs in a text that is exactly one JSON object; nothing for other texts.

    A path joins the keys that lead to a value by '.', with '[]' for an element of an array. Texts nested deeper than
    Python's parser can follow (thousands of levels) count as unreadable.
    """
    found: Counter = Counter()
    try:
        top = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return found
    todo = [("", top)] if isinstance(top, dict) else []
    while todo:
        path, value = todo.pop()
        inner = ([(f"{path}.{key}" if path else key, v) for key, v in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", v) for v in value])
        for name, v in inner:
            found[name, TYPES[type(v)]] += 1
        todo += [(name, v) for name, v in inner if isinstance(v, (dict, list))]
    return found


def profile_json(lines: DataFrame, text: str, file: str) -> DataFrame:
    """One row per path and type in the JSON objects of column ``text``: ``path, type, occurrences, lines, files``.

    ``files`` counts the distinct non-null values of column ``file``. Tasks count before anything is shuffled.
    """
    ship_package(lines.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences, held = Counter(), Counter()
            for source, line in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                for (path, kind), n in paths(line).items():
                    occurrences[source, path, kind] += n
                    held[source, path, kind] += 1
            rows = [(source, path.encode("utf-8", "replace").decode(), kind, n, held[source, path, kind])
                    for (source, path, kind), n in occurrences.items()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)],
                                  names=["file", "path", "type", "occurrences", "lines"])

    counted = lines.select(file, text).mapInArrow(count, "file string, path string, type string, occurrences long, lines long")
    return (counted.groupBy("path", "type", "file").agg(F.sum("occurrences").alias("occurrences"), F.sum("lines").alias("lines"))
            .groupBy("path", "type").agg(F.sum("occurrences").alias("occurrences"), F.sum("lines").alias("lines"), F.count("file").alias("files")))
