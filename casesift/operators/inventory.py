"""Schema discovery for raw reports. The schema is not known up front, so each file is traversed once in Python."""

import json
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from casesift.sources.report_parts import refuse_constant
from casesift.tasks import flat_map, ship_module_to_executors

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def build_field_inventory(files: DataFrame) -> DataFrame:
    """Compute `occurrences` and `file_count` per `field_path` and `json_type` for the reports in the files' `content`.

    Each file is pre-aggregated to its few distinct fields within a task, so only counts are shuffled.
    """
    contents = files.select("path", "content").dropna()
    partial_counts = flat_map(
        contents,
        _count_fields,
        "file string, field_path string, json_type string, seen long",
    )
    return partial_counts.groupBy("field_path", "json_type").agg(
        F.sum("seen").alias("occurrences"), count_distinct("file").alias("file_count")
    )


def _count_fields(file: str, content: str) -> Iterator[tuple]:
    field_counts = Counter()
    stack = [(None, report) for report in _parse_reports(content)]
    while stack:
        for path, value in _get_child_fields(*stack.pop()):
            field_counts[path, type(value)] += 1
            if isinstance(value, (dict, list)):
                stack.append((path, value))
    for (path, value_type), count in field_counts.items():
        yield file, path.encode(errors="backslashreplace").decode(), JSON_TYPES[
            value_type
        ], count


def _get_child_fields(path: str | None, value: object) -> list[tuple[str, object]]:
    if isinstance(value, dict):
        return [
            (key if path is None else f"{path}.{key}", child)
            for key, child in value.items()
        ]
    return (
        [(f"{path or ''}[]", child) for child in value]
        if isinstance(value, list)
        else []
    )


def _parse_reports(content: str) -> list:
    try:
        document = json.loads(content, parse_int=float, parse_constant=refuse_constant)
    except (ValueError, RecursionError):
        return []
    results = document.get("results") if isinstance(document, dict) else None
    return results if isinstance(results, list) else []


ship_module_to_executors(__name__)
