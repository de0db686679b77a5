"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints within Hamming distance ``r`` share a variant that is about ``r / 2`` bits from
both. Each distinct fingerprint therefore generates its variants within half the radius, and
fingerprints whose variants collide are linked. The search is exact.

Variants are never shuffled. Each belongs to a bucket (the ``cell`` column) keyed by the parities of
a few bit groups, so a fingerprint's hundreds of variants fall into a few buckets. The fingerprint
is replicated once to each of those buckets, where its variants are generated locally. Flipping any
single bit changes the bucket, which limits skew from large clusters of near-duplicates.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayline.frames import LookupTable, MaterializedFrame, shuffle_partitions
from quayline.functions.columns import nested_literal
from quayline.llm.components import connected_components
from quayline.llm.corpus import with_row_key, row_key, spread, limit_arrow_batch_size

BITS = 64
HALVES = range(BITS // 2), range(BITS // 2, BITS)
HASH_SEED = 42
SHINGLES_AT_ONCE = 65_535
VARIANTS_PER_TASK = 16_000_000
VARIANTS_PER_CELL = 1_000_000
MIN_PARITY_GROUPS = 8

MasksByStep = dict[int, list[int]]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the row's connected component, including its own. Null and empty texts have
    fingerprint zero and are linked normally. Texts are not truncated. Duplicate rows each produce
    an output row. ``component_id`` is null only if every id in the component is null. Empty input
    produces an empty result. Other columns are ignored regardless of their names.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    joined_df = _find_representatives(fingerprints, max_distance).join(
        fingerprints, "fingerprint", "left"
    )
    component_id = F.coalesce("leader.key.doc_id", "key.doc_id")
    return joined_df.select(
        "key.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept. Null ids sort last and ties are broken by text hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _find_representatives(fingerprints, max_distance).join(
        fingerprints, "fingerprint"
    )
    is_representative = F.col("key") == F.col("leader.key")
    key_counts = members.groupBy("key", is_representative.alias("leads")).count()
    duplicate_keys = LookupTable(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )
    duplicate_representatives = LookupTable(duplicate_keys.rows.filter("leads"))

    keyed_df = with_row_key(docs)
    deduped_df = duplicate_keys.join(keyed_df, "key", "left_anti")
    if duplicate_representatives.row_count:
        deduped_df = deduped_df.unionByName(
            duplicate_representatives.join(keyed_df, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped_df.select("row.*")


def find_fingerprint_pairs(
    distinct_fingerprints: MaterializedFrame, max_distance: int
) -> DataFrame:
    """Return verified pairs that transitively link all fingerprints within ``max_distance`` bits.

    Every fingerprint that generates a variant is within ``max_distance`` of any fingerprint whose
    half-radius ball contains that variant. Each is therefore paired only with the smallest of
    those, the variant's hub, so the pair count is linear rather than quadratic in collision size.

    An odd radius cannot be split evenly, so one side must also search the shell one bit outside its
    ball. At that odd distance, exactly one of the two fingerprints has even parity, and most of the
    differing bits are in one 32-bit half. Shell variants are therefore needed only for even-parity
    fingerprints and flips within one half, about a quarter of the total.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    half_radius, is_odd = divmod(max_distance, 2)
    ball_masks = [
        mask
        for flip_count in range(half_radius + 1)
        for mask in _generate_flip_masks(range(BITS), flip_count)
    ]
    shell_masks = (
        [
            mask
            for bits in HALVES
            for mask in _generate_flip_masks(bits, half_radius + 1)
        ]
        if is_odd
        else []
    )

    variant_count = distinct_fingerprints.row_count * (
        len(ball_masks) + len(shell_masks) // 2
    )
    num_partitions = max(
        variant_count // VARIANTS_PER_TASK + 1,
        shuffle_partitions(distinct_fingerprints.rows.sparkSession),
    )
    groups = _parity_groups(variant_count)
    ball_by_step = _group_masks_by_step(ball_masks, groups)
    shell_by_step = _group_masks_by_step(shell_masks, groups)

    fingerprint_col = F.col("fingerprint")
    base_bucket = sum(
        F.bit_count(fingerprint_col.bitwiseAND(group)) % 2 * 2**index
        for index, group in enumerate(groups)
    )
    is_even = F.bit_count(fingerprint_col) % 2 == 0
    steps = F.when(
        is_even, nested_literal(list(ball_by_step | shell_by_step), "array<bigint>")
    )
    steps = steps.otherwise(nested_literal(list(ball_by_step), "array<bigint>"))
    collisions = (
        distinct_fingerprints.rows.select(fingerprint_col)
        .repartition(num_partitions, fingerprint_col)
        .select(fingerprint_col, F.explode(steps).alias("step"))
        .select(fingerprint_col, base_bucket.bitwiseXOR(F.col("step")).alias("cell"))
        .repartition(num_partitions, "cell")
        .withColumns(
            {"step": base_bucket.bitwiseXOR(F.col("cell")), "is_even": is_even}
        )
        .groupBy("cell")
        .applyInArrow(
            lambda bucket: _find_collisions(bucket, ball_by_step, shell_by_step),
            "fingerprint bigint, hub bigint",
        )
    )
    return collisions.distinct().filter(
        F.bit_count(fingerprint_col.bitwiseXOR(F.col("hub"))) <= max_distance
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Because the text is ``bytes``, lowercasing and whitespace splitting are ASCII-only. A text with
    fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint_text = partial(fingerprint, shingle_words=shingle_words)

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_text(text.as_py() or b"") for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(F.col("text").cast("binary")).alias("fingerprint")
    return MaterializedFrame(
        spread(docs).select(row_key().alias("key"), fingerprint_col)
    ).rows


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> LookupTable:
    """Map each duplicate or linked fingerprint to the first row of its connected component."""
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct_fingerprints = MaterializedFrame(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(
        find_fingerprint_pairs(distinct_fingerprints, max_distance)
    )
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members = MaterializedFrame(
        distinct_fingerprints.rows.join(components, "fingerprint", "left")
        .filter(F.isnotnull("root") | (F.col("rows") > 1))
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    ).rows
    representatives = LookupTable(
        members.groupBy("root").agg(F.min("first").alias("leader"))
    )
    return LookupTable(
        representatives.join(members, "root").select("fingerprint", "leader")
    )


def _find_collisions(
    bucket: pa.Table, ball_by_step: MasksByStep, shell_by_step: MasksByStep
) -> pa.Table:
    """Pair each ``fingerprint`` with each variant's ``hub`` in the bucket, excluding self-pairs."""
    fingerprints, steps, is_even = (
        bucket[name].to_numpy() for name in ("fingerprint", "step", "is_even")
    )

    def generate_variants(
        masks_by_step: MasksByStep, row_filter: np.ndarray | bool = True
    ) -> Iterator[tuple]:
        for step, masks in masks_by_step.items():
            sources = fingerprints[row_filter & (steps == step)]
            yield np.repeat(sources, len(masks)), np.bitwise_xor.outer(
                sources, masks
            ).ravel()

    sources, ball_variants = map(np.concatenate, zip(*generate_variants(ball_by_step)))
    if not len(ball_variants):
        return pa.table({"fingerprint": sources, "hub": sources})
    ball_variants, indices = np.unique(ball_variants, return_inverse=True)
    hubs = np.full(len(ball_variants), sources.max())
    np.minimum.at(hubs, indices, sources)

    def pair_with_hubs(sources: np.ndarray, indices: np.ndarray) -> pa.Table:
        is_not_hub = sources != hubs[indices]
        return pa.table(
            {"fingerprint": sources[is_not_hub], "hub": hubs[indices[is_not_hub]]}
        )

    pairs = [pair_with_hubs(sources, indices)]
    for sources, shell_variants in generate_variants(shell_by_step, is_even):
        indices = np.searchsorted(ball_variants[:-1], shell_variants)
        is_collision = ball_variants[indices] == shell_variants
        pairs.append(pair_with_hubs(sources[is_collision], indices[is_collision]))
    return pa.concat_tables(pairs).combine_chunks()


def _parity_groups(variant_count: int) -> list[int]:
    """Return masks that partition the bits into enough groups to keep buckets small.

    No group spans both 32-bit halves, so shell variants fall into as few buckets as possible.
    """
    group_count = max(
        (variant_count // VARIANTS_PER_CELL).bit_length(), MIN_PARITY_GROUPS
    )
    groups_per_half = zip(HALVES, (group_count // 2, group_count - group_count // 2))
    return [
        _bits_to_mask(bits[offset::stride])
        for bits, stride in groups_per_half
        for offset in range(stride)
    ]


def _group_masks_by_step(masks: list[int], groups: list[int]) -> MasksByStep:
    """Group masks by step: the parities they flip, which is the XOR offset to the target bucket."""
    masks_by_step = defaultdict(list)
    for mask in masks:
        flip_counts = (((mask & group) % 2**BITS).bit_count() for group in groups)
        masks_by_step[
            sum(count % 2 * 2**index for index, count in enumerate(flip_counts))
        ].append(mask)
    return dict(masks_by_step)


def _generate_flip_masks(bits: Iterable[int], flip_count: int) -> list[int]:
    """Return a mask for every combination of ``flip_count`` of the given bit positions."""
    return [_bits_to_mask(positions) for positions in combinations(bits, flip_count)]


def _bits_to_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64).item()
