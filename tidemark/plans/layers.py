"""Set up the lake layers, verify their contents and identify obsolete data folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.frames import small_frame, prepend_literals, union_all
from tidemark.schemas import build_schema
from tidemark.sources.files import Files
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import CORE_OBJECTS, RAW_PRICES, RAW_SENTIMENT, Lake, is_view
from tidemark.sources.tables import PERIOD, VERSION, TableSpec


def set_up(lake: Lake) -> None:
    """Create missing tables (empty, with their declared schemas) and the mart view. Existing tables are unchanged."""
    for spec in CORE_OBJECTS:
        lake.table(spec).create()


def import_history(
    lake: Lake, inputs: Inputs, specs: Sequence[TableSpec] = (RAW_PRICES, RAW_SENTIMENT)
) -> None:
    """Copy the input RAW tables into the lake as is, exactly once. The lake does not need the inputs afterwards."""
    for spec in specs:
        table = lake.table(spec)
        path = inputs.path(spec.name)
        source_path = Files(lake.spark, path).absolute(path)
        if source_path not in table.state().marks:
            table.append(inputs.read(spec.name), {source_path: 1}, compact=False)


def _count_rows(lake: Lake, specs: Sequence[TableSpec]) -> DataFrame:
    return union_all(
        prepend_literals(
            lake.read(spec).agg(F.count("*").alias("row_count")),
            layer=spec.layer,
            table_name=spec.name,
            kind="view" if is_view(spec) else "table",
            column_count=len(spec.schema),
        )
        for spec in specs
    )


def list_objects(lake: Lake) -> DataFrame:
    """List every table and view in the lake with its row and column counts."""
    return _count_rows(lake, lake.objects())


def verify_row_counts(lake: Lake) -> DataFrame:
    """Return the row count and status (OK or EMPTY) of each object that a full build populates."""
    status = F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY")
    return _count_rows(lake, CORE_OBJECTS).select(
        "layer", "table_name", "row_count", status.alias("status")
    )


def list_data_folders(lake: Lake) -> DataFrame:
    """List the data folders of every table, flagging those that are ``current``.

    A plain Parquet reader can read a table from its current folders. The others are safe to delete when no job is
    running.
    """
    files, folders = Files(lake.spark, lake.root), []
    for spec in lake.objects():
        path, partition_versions = (
            lake.path(spec.layer, spec.name),
            lake.table(spec).state().periods,
        )
        current_dirs = {
            f"{VERSION}={version}/{PERIOD}={name}"
            for name, version in partition_versions.items()
        }
        if spec.append_only:
            folders.append((spec.name, path, True))
        for name in files.names_in(path):
            if not name.startswith(VERSION):
                folders.append((spec.name, f"{path}/{name}", False))
            elif not spec.append_only:
                partition_dirs = [
                    f"{name}/{subdir}"
                    for subdir in files.names_in(f"{path}/{name}")
                    if subdir.startswith(PERIOD)
                ]
                folders += [
                    (spec.name, f"{path}/{subdir}", subdir in current_dirs)
                    for subdir in partition_dirs
                ]
    return small_frame(
        lake.spark,
        folders,
        build_schema(table_name="string", folder="string", current="boolean"),
    )
