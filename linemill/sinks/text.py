"""Tab-separated text outputs, without header or quoting."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from linemill.functions.columns import ColumnOrName
from linemill.functions.text import join_with_tabs
from linemill.operators.ordering import sort_globally
from linemill.session import rebind_to_session, create_child_session
from linemill.storage import filesystem


def write_text(
    df: DataFrame,
    output: str,
    columns: Sequence[str],
    *,
    order_by: Sequence[ColumnOrName] = (),
    many_ties: bool = False,
    divide_by: str | None = None,
    divisions: Iterable[int | str] = (),
    folder_is_ours: bool = False,
) -> None:
    """Write one line per row, then the success marker.

    With ``order_by``, the output is globally sorted when its files are read in name order. Set
    ``many_ties`` unless the sort keys are unique.

    With ``divide_by``, the output is partitioned by that column into subfolders such as
    ``bucket=3``, and the sort order applies within each. All partitions are committed together,
    and a large one is written by multiple tasks. The values in ``divisions`` get a subfolder even
    if they have no rows, so that readers can distinguish an empty partition from a missing one.

    Fails if the output folder exists. Set ``folder_is_ours`` to skip this check when the job has
    already performed it and has since written side outputs there.
    """
    spark = df.sparkSession
    if not folder_is_ours:
        filesystem.raise_if_exists(spark, output)
    for value in divisions:
        filesystem.make_folder(spark, f"{output}/{divide_by}={value}")
    partition_cols = [divide_by] if divide_by else []
    if order_by:
        df = sort_globally(df, *partition_cols, *order_by, many_ties=many_ties)
    (
        df.select(*partition_cols, join_with_tabs(*columns).alias("_line"))
        .write.mode("append")
        .options(**filesystem.SUCCESS_MARKER_OPTIONS)
        .partitionBy(partition_cols)
        .text(str(output))
    )


def write_text_by_kind(
    lines: DataFrame, output: str, folders_by_kind: Mapping[str, str]
) -> None:
    """Write each ``line`` to the folder for its ``kind``, in one pass without sorting or caching.

    Files are named ``part-KIND-*``. The success marker is written to ``output`` once all files
    have been moved into place.
    """
    spark = lines.sparkSession
    staging_dir = f"{output}/_staging"
    session = create_child_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": len(folders_by_kind) + 1}
    )
    rebind_to_session(session, lines).write.partitionBy("kind").text(staging_dir)
    for kind, folder in folders_by_kind.items():
        filesystem.make_folder(spark, folder)
        for name in filesystem.names_in(spark, f"{staging_dir}/kind={kind}"):
            target = f"{folder}/{name.replace('part-', f'part-{kind}-', 1)}"
            filesystem.rename(spark, f"{staging_dir}/kind={kind}/{name}", target)
    filesystem.write_small_file(spark, f"{output}/{filesystem.SUCCESS_MARKER}")
