"""Exact deduplication that exchanges compressed fingerprints to avoid shuffling unique texts.

The protocol is the distributed single-shot Bloom filter of Sanders, Schlag and Müller (2013):

1. Each partition sorts short fingerprints of its texts and sends each range, Golomb-coded, to the range's owner.
2. The owner replies to each message with a bitmap of the fingerprints that it has seen more than once.
3. Only the flagged texts, the duplicate candidates, are shuffled and compared byte for byte.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    sha2,
    unhex,
)

from scorepath.llm import golomb
from scorepath.llm.addresses import StoredRows, is_bit_set
from scorepath.llm.arrays import (
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    coalesce_batches,
)
from scorepath.llm.groups import mark_canonical_rows
from scorepath.llm.workers import Batches, map_batches, map_groups
from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.plans.sizing import estimate_num_partitions

ROWS_PER_SENDER = 1 << 19
SHA256_WORDS = 4
MAX_FINGERPRINT_BITS = 62

_MEMBER = "file long, row long, doc_id long, digest binary, position long"
_MESSAGES = f"owner long, code binary, members array<struct<{_MEMBER}>>"
_REPLIES = "file long, row long, bits array<long>"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming. Null becomes an empty string."""
    # The pattern skips single spaces to avoid a regex match at almost every word.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " "
    )


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 1 / 256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` for each row of ``docs``.

    Texts are compared after :func:`normalize_whitespace`, so null equals the empty string. Exactly one row per text is
    kept, even if entire rows are duplicated: the one with the smallest ``doc_id``, nulls last. Other columns are
    ignored, and empty input returns an empty result. ``false_positive_rate`` is the fraction of unique texts that may
    be shuffled unnecessarily. It determines the fingerprint length and never affects the result.
    """
    return _mark_duplicates(
        StoredRows.of(docs.select("doc_id", "text")), false_positive_rate
    ).drop("file", "row")


def drop_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 1 / 256
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all columns unchanged."""
    stored_docs = StoredRows.of(docs)
    return stored_docs.pick(
        _mark_duplicates(stored_docs, false_positive_rate).filter("kept")
    ).select("record.*")


def _mark_duplicates(docs: StoredRows, false_positive_rate: float) -> DataFrame:
    flagged = flag_duplicate_candidates(docs, false_positive_rate)
    singleton_cols = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    unique_docs = (
        flagged.filter(~col("suspect")).drop("suspect").withColumns(singleton_cols)
    )

    fetched = docs.pick(flagged.filter("suspect")).select(
        "row", "file", "record.doc_id", "record.text"
    )
    texts = fetched.withColumns(
        {
            "doc_id": col("doc_id").cast("long"),
            "text": normalize_whitespace(col("text")),
        }
    )
    candidates = materialize(texts.withColumn("digest", _sha256(col("text"))))
    return unique_docs.unionByName(
        mark_canonical_rows(candidates, ["digest", "text"]).drop("text")
    )


def flag_duplicate_candidates(
    docs: StoredRows, false_positive_rate: float
) -> DataFrame:
    """Exchange fingerprints and return each document's row address, ``doc_id``, ``digest`` and ``suspect`` flag."""
    digests = docs.select(
        col("doc_id").cast("long"),
        _sha256(normalize_whitespace(col("text"))).alias("digest"),
    )
    digests, metrics = materialize_with_metrics(digests)
    owners = estimate_num_partitions(digests.sparkSession, metrics["rows"])
    hash_range = min(metrics["rows"] / false_positive_rate, 2**MAX_FINGERPRINT_BITS)
    build_messages = partial(
        _build_fingerprint_messages,
        owners=owners,
        span=max(1, math.ceil(hash_range / owners)),
    )

    # Each stored message also lists its documents. Only its fingerprints are shuffled, and the reply is joined back.
    stored_messages = StoredRows.of(map_batches(digests, build_messages, _MESSAGES))
    replies = map_groups(
        stored_messages.select("owner", "code"),
        ["owner"],
        _build_duplicate_bitmaps,
        _REPLIES,
    )
    joined = stored_messages.in_waves(
        replies,
        lambda messages, bitmaps: messages.join(bitmaps, ["file", "row"], "left"),
    )
    members = joined.select("bits", inline("record.members"))
    is_candidate = coalesce(is_bit_set(col("bits"), col("position")), lit(False))
    return members.select(
        "file", "row", "doc_id", "digest", is_candidate.alias("suspect")
    )


def _sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _build_fingerprint_messages(batches: Batches, owners: int, span: int) -> Batches:
    """Range-partition fingerprints into one message per owner. Each owner covers ``span`` consecutive values."""
    for batch in coalesce_batches(batches, ROWS_PER_SENDER):
        digest_prefixes = flatten_binary_array(batch["digest"])[0].view("<u8")[
            ::SHA256_WORDS
        ]
        fingerprints = (digest_prefixes % np.uint64(owners * span)).astype(np.int64)
        order = np.argsort(fingerprints)
        row_owners, values = np.divmod(fingerprints[order], span)
        owner_ids, counts = np.unique(row_owners, return_counts=True)
        offsets = lengths_to_offsets(counts)
        codes, positions = zip(
            *(
                _encode_fingerprints(values[start:stop])
                for start, stop in pairwise(offsets)
            )
        )
        members = [*batch.take(order).columns, pa.array(np.concatenate(positions))]
        members = pa.StructArray.from_arrays(members, [*batch.schema.names, "position"])
        yield pa.record_batch(
            {
                "owner": owner_ids,
                "code": list(codes),
                "members": build_list_array(members, offsets),
            }
        )


def _encode_fingerprints(fingerprints: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Golomb-encode sorted fingerprints. Return the bytes and each fingerprint's position in the encoded sequence.

    Each fingerprint is sent at most twice, which is enough to signal a duplicate and avoids skew from large groups.
    """
    distinct, counts = np.unique(fingerprints, return_counts=True)
    capped_counts = np.minimum(counts, 2)
    return golomb.encode(np.repeat(distinct, capped_counts)), np.repeat(
        lengths_to_offsets(capped_counts)[:-1], counts
    )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    dup_masks = np.split(
        counts[inverse] > 1,
        lengths_to_offsets([len(values) for values in decoded])[1:-1],
    )
    bitmaps = [
        np.packbits(np.pad(mask, (0, -len(mask) % 64)), bitorder="little").view("<i8")
        for mask in dup_masks
    ]
    replies = pa.table(
        {"file": messages["file"], "row": messages["row"], "bits": pa.array(bitmaps)}
    )
    return replies.filter([bool(bitmap.any()) for bitmap in bitmaps])
