"""Audit the fixity of replicated WARC files using Merkle trees.

The leaves of a file's tree are its records. Each internal node covers a fixed offset range and hashes its children in
order. The tree's shape depends only on offsets, so a corrupt record changes only its ancestors. The audit compares the
replicas' roots, then descends level by level, visiting only the children of mismatched nodes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.steps import store, store_with_metrics
from pricetide.llm.warc import hash_records
from pricetide.operators.skew import stage_for_join

RANGE_BYTES = 64 * 1024
FAN_OUT = 16


def _build_parent_level(children: DataFrame, width: int) -> DataFrame:
    """Compute parent digests. A single child's digest is reused, so a root doesn't depend on other files' tree heights."""
    child_digests = F.sort_array(F.collect_list(F.struct("node", "digest")))["digest"]
    digest = F.when(F.count("*") == 1, child_digests[0]).otherwise(
        F.sha2(F.concat_ws(",", F.lit("range"), child_digests), 256)
    )
    return children.groupBy("replica", "file", _parent_node(width).alias("node")).agg(
        digest.alias("digest")
    )


def _parent_node(width: int) -> Column:
    return F.expr(f"node div {width}")


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees as materialised `levels` of (`replica`, `file`, `node`, `digest`), ordered from leaves to roots.

    A leaf's `node` is its record's offset, and the parent of a node on level i is `node // widths[i]`.
    """

    replicas: Sequence[str]
    levels: Sequence[DataFrame]
    widths: Sequence[int]

    @classmethod
    def build(
        cls,
        files: DataFrame,
        replicas: Sequence[str],
        range_bytes: int = RANGE_BYTES,
        fan_out: int = FAN_OUT,
    ) -> "MerkleTrees":
        """Build the trees in one scan of `read_replica` output, or any DataFrame of (`replica`, `file`, `content`).

        Only digests are shuffled. Rows from unlisted replicas or with a null file name are ignored. Duplicate rows
        count once, and null or empty content is treated as a missing file.
        """
        valid_files = files.filter(
            F.col("replica").isin(*replicas) & F.col("file").isNotNull()
        )
        leaf_digest = F.sha2(
            F.concat_ws(",", F.lit("record"), "offset", "length", "sha256"), 256
        )
        records = (
            hash_records(valid_files)
            .distinct()
            .withColumns({"node": F.col("offset"), "digest": leaf_digest})
        )
        leaves, metrics = store_with_metrics(records, last=F.max("node"))
        levels = [leaves]
        widths = []
        max_node = metrics["last"] or 0
        while max_node:
            widths.append(fan_out if widths else range_bytes)
            levels.append(store(_build_parent_level(levels[-1], widths[-1])))
            max_node //= widths[-1]
        return cls(tuple(replicas), levels, widths)

    def _all_agree(self) -> Column:
        return (F.count("*") == len(self.replicas)) & (
            F.min("digest") == F.max("digest")
        )

    def _by_replica(self, value: Column) -> Column:
        return F.array(
            *(F.max(F.when(F.col("replica") == name, value)) for name in self.replicas)
        )

    def roots(self) -> DataFrame:
        """Return each `file` with its `roots` in replica order (null where it is missing) and an `is_intact` flag."""
        by_file = self.levels[-1].groupBy("file")
        return by_file.agg(
            self._by_replica(F.col("digest")).alias("roots"),
            self._all_agree().alias("is_intact"),
        )

    def suspect_records(self) -> DataFrame:
        """Return the leaves reached by descending through nodes that differ between replicas."""
        frontier = self.levels[-1]
        for children, width in zip(self.levels[-2::-1], self.widths[::-1], strict=True):
            compared = frontier.groupBy("file", F.col("node").alias("parent")).agg(
                self._all_agree().alias("agree")
            )
            mismatched = stage_for_join(compared.filter(~F.col("agree"))).rows
            keyed_children = children.withColumn("parent", _parent_node(width))
            frontier = keyed_children.join(
                mismatched, ["file", "parent"], "left_semi"
            ).drop("parent")
        return frontier

    def damage(self) -> DataFrame:
        """Return one row per `file`, `offset` and `replica` that differs from the reference version at that offset.

        The reference is chosen by preferring readable over unreadable versions, then the one most replicas have, then
        present over absent, then the earliest replica. `finding` is 'unreadable', 'missing', 'unexpected' or 'altered'.
        `repair_from` names a replica with the reference version. Inserted or deleted bytes shift all later records,
        which are also reported because indexes look up records by offset. Empty input produces no rows.
        """
        version_struct = F.struct(
            "sha256", "is_record", "length", "record_id", "target_uri"
        )
        by_offset = (
            self.suspect_records()
            .groupBy("file", "offset")
            .agg(self._by_replica(version_struct).alias("versions"))
        )
        replica_names = F.array(*map(F.lit, self.replicas))
        versions = F.col("versions")

        def build_sort_key(version: Column, index: Column) -> Column:
            votes = F.size(F.filter(versions, lambda other: other.eqNullSafe(version)))
            return F.struct(
                F.coalesce(version["is_record"], F.lit(True)),
                votes,
                version.isNotNull(),
                (-index).alias("earliness"),
            )

        with_reference = by_offset.withColumn(
            "best", -F.array_max(F.transform(versions, build_sort_key))["earliness"]
        )
        per_replica = with_reference.select(
            "*", F.posexplode(versions).alias("at", "own")
        )
        actual = F.col("own")
        reference = versions[F.col("best")]
        finding = (
            F.when(~actual["is_record"], "unreadable")
            .when(actual.isNull() & reference.isNotNull(), "missing")
            .when(actual.isNotNull() & reference.isNull(), "unexpected")
            .when(actual != reference, "altered")
        )
        return per_replica.filter(finding.isNotNull()).select(
            "file",
            "offset",
            replica_names[F.col("at")].alias("replica"),
            finding.alias("finding"),
            F.coalesce(actual["length"], reference["length"]).alias("length"),
            *(
                F.coalesce(reference[field], actual[field]).alias(field)
                for field in ("record_id", "target_uri")
            ),
            F.when(reference["is_record"], replica_names[F.col("best")]).alias(
                "repair_from"
            ),
        )
