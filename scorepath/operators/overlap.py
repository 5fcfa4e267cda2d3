"""Overlap statistics for many-to-many relations, computed without enumerating the member pairs of each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import materialize

COMMON_LABEL_CLASSES = 32


def count_overlapping_members(pairs: DataFrame) -> DataFrame:
    """For each ``member`` with a shared ``label``, count the other members that have any of its labels (``sharers``).

    ``pairs`` must be deduplicated. Members with the same shared labels form an equivalence class, processed once.
    A label is *common* if many classes have it. Classes with the same common labels are grouped again and counted by
    size, so only rare labels, whose fan-out is bounded, are expanded into class pairs.
    """
    shared_labels = pairs.groupBy("label").count().filter(col("count") > 1)
    members, labels = _group_by_label_set(
        lookup_join(pairs, shared_labels, "label", "left_semi").withColumn(
            "size", lit(1)
        )
    )
    common_labels = materialize(
        labels.groupBy("label").count().filter(col("count") > COMMON_LABEL_CLASSES)
    )
    common, rare = (
        materialize(lookup_join(labels, common_labels, "label", how))
        for how in ("left_semi", "left_anti")
    )

    other_classes = rare.toDF("label", "other", "reached")
    rare_overlaps = (
        rare.join(other_classes, "label").select("class", "other", "reached").distinct()
    )
    if common_labels.isEmpty():
        overlaps = rare_overlaps
    else:
        rare_overlaps = materialize(rare_overlaps)
        candidates = lookup_join(rare_overlaps, common, "class")
        double_counted = lookup_join(
            candidates,
            common.withColumnRenamed("class", "other"),
            ["other", "label"],
            "left_semi",
        )
        classes, group_labels = _group_by_label_set(
            common.withColumnRenamed("class", "member")
        )
        common_overlaps = lookup_join(
            classes, _sum_overlapping_class_sizes(group_labels), "class"
        ).select(col("member").alias("class"), "reached")
        overlaps = (
            rare_overlaps.join(double_counted, ["class", "other"], "left_anti")
            .drop("other")
            .unionByName(common_overlaps)
        )
    totals = overlaps.groupBy("class").agg((F.sum("reached") - 1).alias("sharers"))
    return lookup_join(members, totals, "class").select("member", "sharers")


def _group_by_label_set(member_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group members by label set. Return each member's ``class`` and each class's labels with its total ``size``."""
    member_labels = materialize(member_labels)
    # A 128-bit fingerprint identifies the label set without collecting it.
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "label")).alias(f"h{seed}") for seed in range(2))
    )
    members = materialize(
        member_labels.groupBy("member", "size").agg(fingerprint.alias("class"))
    )
    classes = members.groupBy("class").agg(
        F.min("member").alias("member"), F.sum("size").alias("size")
    )
    return members, materialize(
        lookup_join(member_labels.drop("size"), classes, "member").select(
            "label", "class", "size"
        )
    )


def _sum_overlapping_class_sizes(labels: DataFrame) -> DataFrame:
    """For each ``class``, sum the sizes of all classes that share a label with it, including itself.

    Overlap through a class's most frequent label is taken from that label's total, avoiding a pairwise join on it.
    """
    totals = labels.groupBy("label").agg(
        count("*").alias("classes"), F.sum("size").alias("holders")
    )
    top_label = F.max(struct("classes", "label", "holders")).alias("top")
    top_labels = materialize(
        lookup_join(labels, totals, "label").groupBy("class").agg(top_label)
    )
    remaining_labels = materialize(
        lookup_join(labels, top_labels, "class").filter(
            col("label") != col("top.label")
        )
    )
    other_classes = labels.toDF("label", "other", "reached")
    class_pairs = (
        lookup_join(remaining_labels, other_classes, "label")
        .select("class", "top.label", "other", "reached")
        .distinct()
    )
    extra_overlaps = class_pairs.join(
        other_classes, ["label", "other"], "left_anti"
    ).select("class", "reached")
    overlaps = top_labels.select(
        "class", col("top.holders").alias("reached")
    ).unionByName(extra_overlaps)
    return materialize(overlaps.groupBy("class").agg(F.sum("reached").alias("reached")))


def compute_degree_histogram(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Compute the degree histogram for both columns of the distinct ``pairs``. The columns must have the same type.

    Per ``side`` and ``degree``, count all ``members`` and those sharing a partner with another one (``overlapping``).
    """

    def endpoint(side: str, other_side: str) -> Column:
        return struct(
            lit(side).alias("side"),
            col(side).alias("member"),
            col(other_side).alias("partner"),
        )

    endpoints = pairs.select(
        inline(array(endpoint(left, right), endpoint(right, left)))
    )
    degrees = endpoints.groupBy("side", "member").agg(
        count("*").alias("degree"), F.min("partner").alias("partner")
    )

    # Each degree-1 member adds 1 to its partner's exclusive count. Members with only exclusive partners don't overlap.
    opposite_side = when(col("side") == left, right).otherwise(left)
    member_row = struct("side", "member", "degree", lit(0).alias("exclusive"))
    partner_row = struct(
        opposite_side.alias("side"),
        col("partner").alias("member"),
        lit(0).alias("degree"),
        lit(1).alias("exclusive"),
    )
    contributions = degrees.select(
        inline(
            when(col("degree") == 1, array(member_row, partner_row)).otherwise(
                array(member_row)
            )
        )
    )
    members = contributions.groupBy("side", "member").agg(
        *(F.sum(name).alias(name) for name in ("degree", "exclusive"))
    )
    return members.groupBy("side", "degree").agg(
        count("*").alias("members"),
        count_if(col("exclusive") < col("degree")).alias("overlapping"),
    )
