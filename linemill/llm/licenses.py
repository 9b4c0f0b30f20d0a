"""License detection using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    first,
    floor,
    greatest,
    lit,
    ln,
    log1p,
    log2,
    lower,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from linemill.llm.corpus import let, row_key, write_down

SHINGLE_WORDS = 3
# Broadcast the template tables if they have at most this many shingles and bands in total (about
# 100 MB). Otherwise, fall back to a shuffle join.
MAX_BROADCAST_ENTRIES = 1_000_000


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_containment_percent: int = 85,
    rows_per_band: int = 2,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license`` whose template ``text`` the document contains.

    A document matches if one of its windows has at least ``min_containment_percent`` percent of the
    template's three-word shingles, ignoring case and punctuation; that fraction is the
    ``containment``. Windows are at least twice the template's length and overlap by half, so a full
    copy always fits in one. Candidates come from MinHash LSH, with enough bands that even the least
    similar match is missed with at most ``miss_probability``. Shingles are then compared exactly.

    Several versions of a license may match. ``is_best`` marks each document's highest containment,
    with ties broken by the most ``shared_shingles`` and then by license name. Texts and templates
    that are null or under three words never match, nor do templates with a null name. Duplicate
    rows are reported once. Only windows that contain template shingles are shuffled.
    """
    if not (
        0 < min_containment_percent <= 100
        and 0 < miss_probability < 1
        and rows_per_band > 0
    ):
        raise ValueError(
            "the containment, the chance of a miss or the band size is out of range"
        )
    templates = write_down(
        _prepare_templates(
            templates, min_containment_percent, rows_per_band, miss_probability
        )
    )
    num_entries = templates.agg(F.sum(size("shingles") + col("bands"))).first()[0] or 0
    maybe_broadcast = (
        broadcast if num_entries <= MAX_BROADCAST_ENTRIES else lambda df: df
    )

    template_shingles = templates.select(
        explode("shingles").alias("shingle"), "stride", "fewest", "bands"
    )
    windows = _build_document_windows(
        documents, maybe_broadcast(template_shingles.distinct())
    )
    band = explode(_band_keys(rows_per_band)).alias("band")
    candidates = (
        windows.select("row_key", "stride", "window", "shingles", band)
        .join(maybe_broadcast(templates.select("template", band)), "band")
        .dropDuplicates(["row_key", "stride", "window", "template"])
    )
    template_lookup = templates.select(
        "template", "license", "needed", col("shingles").alias("all")
    )
    num_shared = size(array_intersect("shingles", "all"))
    match = struct(
        (num_shared / size("all")).alias("containment"),
        num_shared.alias("shared_shingles"),
    )
    rank_window = Window.partitionBy("row_key").orderBy(desc("match"), "license")
    return (
        candidates.join(maybe_broadcast(template_lookup), "template")
        .filter(num_shared >= col("needed"))
        .groupBy("row_key", "license")
        .agg(F.max(match).alias("match"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
        .select("row_key.doc_id", "license", "match.*", "is_best")
    )


def required_band_count(
    similarity: Column, rows_per_band: int, miss_probability: float
) -> Column:
    """Return the minimum band count that meets ``miss_probability`` at this Jaccard similarity."""
    return ceil(ln(lit(miss_probability)) / log1p(-F.pow(similarity, rows_per_band)))


def _word_shingles() -> Column:
    """Split ``text`` into an array of shingles, each a struct of `SHINGLE_WORDS` words."""

    def build_shingles(words: Column) -> Column:
        num_shingles = greatest(size(words) - SHINGLE_WORDS + 1, lit(0))
        return arrays_zip(
            *(
                F.slice(words, 1 + offset, num_shingles)
                for offset in range(SHINGLE_WORDS)
            )
        )

    return let(
        array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), ""), build_shingles
    )


def _prepare_templates(
    templates: DataFrame,
    min_containment_percent: int,
    rows_per_band: int,
    miss_probability: float,
) -> DataFrame:
    """Compute each template's shingles and the LSH settings shared by similar-length templates."""
    min_shared = ceil(size("shingles") * min_containment_percent / 100)
    # In the worst case, the rest of a matching window is filled with shingles not in the template.
    min_similarity = min_shared / (size("shingles") + 2 * col("stride") - min_shared)
    by_stride = Window.partitionBy("stride")
    return (
        templates.select("license", _word_shingles().alias("runs"))
        .filter(col("license").isNotNull() & (size("runs") > 0))
        .select(
            "license",
            array_distinct(transform("runs", lambda shingle: xxhash64(shingle))).alias(
                "shingles"
            ),
            F.pow(2, ceil(log2(size("runs")))).cast("int").alias("stride"),
        )
        .distinct()
        .select(
            "*",
            xxhash64("license", "shingles", "stride").alias("template"),
            min_shared.alias("needed"),
            F.min(min_shared).over(by_stride).alias("fewest"),
            required_band_count(
                F.min(min_similarity).over(by_stride), rows_per_band, miss_probability
            ).alias("bands"),
        )
    )


def _build_document_windows(
    documents: DataFrame, template_shingles: DataFrame
) -> DataFrame:
    """Build the windows for each stride, keeping only ``shingles`` that occur in a template.

    Dropping the other shingles does not affect containment and can only raise a window's similarity.
    """
    window_id = floor(col("place") / col("stride"))
    return (
        documents.select(row_key(), "text")
        .select("row_key", posexplode(_word_shingles()).alias("place", "run"))
        .select("row_key", "place", xxhash64("run").alias("shingle"))
        .join(template_shingles, "shingle")
        .withColumn("window", explode(array(window_id - 1, window_id)))
        .groupBy("row_key", "stride", "window")
        .agg(
            collect_set("shingle").alias("shingles"),
            *(first(name).alias(name) for name in ("fewest", "bands")),
        )
        .filter(size("shingles") >= col("fewest"))
    )


def _band_keys(rows_per_band: int) -> Column:
    def hash_band(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return array_min(
                transform("shingles", lambda s: xxhash64(s, band, lit(row)))
            )

        return xxhash64("stride", band, *map(minhash, range(rows_per_band)))

    return transform(sequence(lit(1), "bands"), hash_band)
