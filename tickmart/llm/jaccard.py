"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao et al., 2008).

1. Group documents with identical shingle sets into classes and keep one representative per class.
2. Sort shingles by ascending document frequency. Two sets can only match if their prefixes
   overlap, so documents with only unique shingles in their prefix are pruned. This removes most.
3. Join the remaining documents on prefix shingles, applying length, positional and suffix filters.
4. Verify each remaining candidate pair once.

Connected components do not require every edge. Each document is first compared with the leader
documents of its prefix shingles, which connects a near-duplicate cluster with a few pairs per
member. The full join then runs only across those components, so connectivity is still exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays, frames, shingles, text
from tickmart.operators.components import find_component_roots
from tickmart.operators.lookup import LookupTable
from tickmart.sources.workspace import materialize, materialize_with_metrics

# Number of 64-bit words in a suffix signature. Each bit represents one hash bucket.
_SUFFIX_WORDS = 8
# Approximate shingles held in memory per task, for pair verification and signature computation.
_VERIFY_SHINGLES = 4_000_000
_SIGN_SHINGLES = 1_000_000


class JaccardJoin:
    """Find documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``.

    The full text is split on ASCII whitespace, with A to Z lowercased. The threshold is inclusive
    and compared using integer arithmetic. A text with fewer than ``width`` words yields one
    shingle. A text that is null or has no words matches nothing. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the text with the smallest hash. Other columns are
    ignored, and empty input produces empty results.

    ``members`` contains each ``doc_id`` with its ``n_shingles`` and ``class_id``, the smallest id
    with the same set. Each shingle's postings are joined in tiles of about ``tile_rows`` per side.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_rows: int = 512,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1."
            )
        self._spark = docs.sparkSession
        self._docs = docs
        self._tile_rows = tile_rows
        self._parts, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        texts = text.select_id_and_text(docs).withColumn(
            "text_hash", F.xxhash64("text")
        )
        with frames.eager_shuffle_cleanup(self._spark):
            self._members, metrics = materialize_with_metrics(
                _assign_duplicate_classes(texts.dropna(subset="doc_id"), width),
                shingles=F.sum(
                    F.when(F.col("doc_id") == F.col("class_id"), F.col("n_shingles"))
                ),
                repeats=F.count_if(F.col("rows") > 1),
            )
            self._has_repeats = metrics["repeats"] > 0
            self._sets, self._shingles = self._rare_first(
                texts, width, metrics["shingles"]
            )
        self.members = self._members.select("doc_id", "n_shingles", "class_id")

    def links(self) -> DataFrame:
        """Return matching class pairs (``left_id < right_id``) with ``overlap`` and ``jaccard``."""
        with frames.eager_shuffle_cleanup(self._spark):
            return self._links_across(
                self._sets.withColumn("component", F.col("doc_id"))
            )

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each one matches."""
        classes = self.members.groupBy("class_id").agg(F.count("*").alias("copies"))
        class_sizes = LookupTable(classes, ["class_id"])
        symmetric_edges = self.links().selectExpr(
            "stack(2, left_id, right_id, right_id, left_id)"
        )
        neighbors = class_sizes.attach(symmetric_edges.toDF("own", "class_id")).select(
            "own", "copies"
        )
        totals = (
            neighbors.union(class_sizes.table.selectExpr("class_id", "copies - 1"))
            .groupBy(F.col("own").alias("class_id"))
            .agg(F.sum("copies").alias("n_links"))
        )
        with_counts = LookupTable(totals, ["class_id"]).attach(self.members)
        return with_counts.select(*self.members.columns, "n_links")

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in the connected component."""
        return self._components().select(
            "doc_id", "n_shingles", "component_id", "class_id"
        )

    def deduplicated(self) -> DataFrame:
        """Return one row per component: the document with the smallest id, with all its columns."""
        representatives = self._components().where(
            F.col("doc_id") == F.col("component_id")
        )
        keyed_docs = self._docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
                "text_hash"
            ),
            F.struct("*").alias("row"),
        )
        return self._rows_of(representatives, keyed_docs).select("row.*")

    def _components(self) -> DataFrame:
        with frames.eager_shuffle_cleanup(self._spark):
            roots = find_component_roots(
                _as_edges(self._verified(self._leader_pairs()))
            )
            initial_roots = LookupTable(
                roots.selectExpr("node AS doc_id", "root AS component"), ["doc_id"]
            )
            labelled = initial_roots.attach(self._sets, "left")
            cross_links = self._links_across(
                labelled.withColumn("component", F.coalesce("component", "doc_id"))
            )
            if not cross_links.isEmpty():
                roots = find_component_roots(
                    roots.toDF("node", "parent").union(_as_edges(cross_links))
                )
            final_roots = LookupTable(
                roots.selectExpr("node AS class_id", "root"), ["class_id"]
            )
        with_roots = final_roots.attach(self._members, "left")
        return with_roots.withColumn("component_id", F.coalesce("root", "class_id"))

    def _rows_of(self, members: DataFrame, df: DataFrame) -> DataFrame:
        """Return one row of ``df`` per member. Avoids shuffling text if ``members`` is small."""
        join_keys = ["doc_id", "text_hash"]
        if self._has_repeats:
            df = df.dropDuplicates(join_keys)
        return LookupTable(members.select(*join_keys), join_keys).matches_in(df)

    def _rare_first(
        self, texts: DataFrame, width: int, total_shingles: int | None
    ) -> tuple[DataFrame, int]:
        """Return the shingle sets of the candidate classes and their total shingle count.

        Each set has its ``size`` and its ``shared`` shingles in ascending frequency order. Unique
        shingles would sort first but can never match, so only their count is needed.
        """
        representatives = self._members.where("doc_id = class_id AND n_shingles > 0")
        shared_counts = shingles.count_shared_shingles(
            self._rows_of(representatives, texts), width, total_shingles
        )
        candidates, metrics = materialize_with_metrics(
            representatives.join(shared_counts, "doc_id").where(
                F.col("shared") * self._whole >= F.col("n_shingles") * self._parts
            ),
            shingles=F.coalesce(F.sum("n_shingles"), F.lit(0)),
        )
        sets = materialize(
            shingles.extract_shingles(self._rows_of(candidates, texts), width)
        )
        postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
        frequencies = LookupTable(
            postings.groupBy("shingle").count().where("count > 1"), ["shingle"]
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        # Repartition first: collect_list does not benefit from map-side partial aggregation.
        by_document = (
            frequencies.attach(postings).repartition("doc_id").groupBy("doc_id")
        )
        sorted_sets = by_document.agg(sorted_shingles.alias("shared"))
        sizes = candidates.selectExpr("doc_id", "n_shingles AS size")
        return materialize(sorted_sets.join(sizes, "doc_id")), metrics["shingles"]

    def _needed(self, left_size: Column, right_size: Column) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return _ceil_div(
            (left_size + right_size) * self._parts, self._parts + self._whole
        )

    def _with_prefix(self, sets: DataFrame) -> DataFrame:
        """Add ``prefix``, the number of shared shingles in each set's probing prefix."""
        min_overlap = _ceil_div(F.col("size") * self._parts, self._whole)
        prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
        return sets.withColumn("prefix", prefix_length.cast("int"))

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Return one row per prefix ``shingle``. ``rest`` counts it and all later shingles."""
        with_prefix = self._with_prefix(sets).withColumn("rest", F.size("shared"))
        return (
            with_prefix.withColumn("shared", F.slice("shared", 1, "prefix"))
            .select("*", F.posexplode("shared").alias("place", "shingle"))
            .withColumn("rest", F.col("rest") - F.col("place"))
            .drop("shared", "prefix", "place")
        )

    def _leader_pairs(self) -> DataFrame:
        """Pair each set with up to two leader documents that share one of its prefix shingles.

        One leader is chosen by earliest shingle position, and the other by smallest id hash.
        """
        postings = self._postings(self._sets)
        sort_keys = {
            "typical": F.col("size") - F.col("rest"),
            "any": F.xxhash64("doc_id"),
        }
        leaders = postings.groupBy("shingle").agg(
            F.count("*").alias("count"),
            F.min(F.struct(sort_keys["typical"].alias("order"), "doc_id")).alias(
                "typical"
            ),
            F.min_by("doc_id", sort_keys["any"]).alias("any_id"),
        )
        flat_leaders = leaders.where("count > 1").selectExpr(
            "shingle", "typical.order", "typical.doc_id AS typical_id", "any_id"
        )
        with_leaders = LookupTable(flat_leaders, ["shingle"]).attach(
            postings.select("doc_id", "shingle")
        )
        doc_leaders = with_leaders.groupBy("doc_id").agg(
            F.min_by("typical_id", F.struct("order", "typical_id")).alias("typical_id"),
            F.min_by("any_id", F.xxhash64("any_id")).alias("any_id"),
        )
        pairs = doc_leaders.select(
            "doc_id", F.explode(F.array("typical_id", "any_id")).alias("other")
        )
        return _distinct_pairs(pairs, F.col("doc_id"), F.col("other"))

    def _links_across(self, sets: DataFrame) -> DataFrame:
        """Return all matching pairs of sets with different ``component`` values."""
        # The smaller set of a pair only needs the shorter indexing prefix, which assumes equal sizes.
        is_indexed = F.col("rest") >= self._needed(F.col("size"), F.col("size"))
        postings = self._postings(sets).withColumn("indexed", is_indexed)
        shingle_stats = LookupTable(
            _find_cross_component_shingles(postings), ["shingle"]
        )
        can_match = F.col("rest") >= self._needed(F.col("size"), F.col("smallest"))
        candidate_ids = (
            shingle_stats.attach(postings).where(can_match).select("doc_id").distinct()
        )
        suffix_schema = ", ".join(
            f"suffix_{word} long" for word in range(_SUFFIX_WORDS)
        )
        signatures = self._with_prefix(
            LookupTable(candidate_ids, ["doc_id"]).matches_in(sets)
        ).mapInArrow(
            _build_signature_postings,
            f"doc_id long, size long, component long, shingle long, rest long, {suffix_schema}",
        )
        signatures = materialize(
            shingle_stats.attach(signatures)
            .where(can_match)
            .withColumn("indexed", is_indexed)
        )

        probes, index = self._tiles(signatures)
        x, y = F.col("x"), F.col("y")
        min_overlap = self._needed(x["size"], y["size"])
        # Each hash bucket whose parity differs between the suffixes implies an unmatched shingle.
        hamming_distance = sum(
            F.bit_count(x[f"suffix_{word}"].bitwiseXOR(y[f"suffix_{word}"]))
            for word in range(_SUFFIX_WORDS)
        )
        candidates = probes.join(
            index.hint("merge"), ["shingle", "major", "row", "column"]
        ).where(
            (x["component"] != y["component"])
            & (
                (y["size"] < x["size"])
                | ((y["size"] == x["size"]) & (y["doc_id"] < x["doc_id"]))
            )
            & (y["size"] * self._whole >= x["size"] * self._parts)
            & (F.least(x["rest"], y["rest"]) >= min_overlap)
            & (hamming_distance <= x["rest"] + y["rest"] - 2 * min_overlap)
        )
        return self._verified(_distinct_pairs(candidates, x["doc_id"], y["doc_id"]))

    def _tiles(self, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the probe postings ``x`` and index postings ``y`` with salted tile join keys.

        Probes from a shingle's largest (``major``) component join only with postings from other
        components, so pairs within that component are never generated.
        """
        fields = ["doc_id", "size", "component", "rest"]
        posting = F.struct(
            *fields, *(f"suffix_{word}" for word in range(_SUFFIX_WORDS))
        )
        in_major = F.col("component") == F.col("major_component")
        major = F.col("major")
        n_probes = F.when(major, F.col("major_probes")).otherwise(
            F.expr("probes - major_probes")
        )
        n_indexed = F.when(major, F.expr("partners - major_partners")).otherwise(
            F.col("partners")
        )
        n_rows = _ceil_div(n_probes, self._tile_rows)
        n_cols = _ceil_div(n_indexed, self._tile_rows)

        def key_by_tile(
            df: DataFrame, alias: str, row: Column, column: Column
        ) -> DataFrame:
            join_keys = ["shingle", "major", row.alias("row"), column.alias("column")]
            return df.where(n_indexed > 0).select(*join_keys, posting.alias(alias))

        def assign_salt(n_tiles: Column) -> Column:
            return F.pmod(F.xxhash64("doc_id"), F.greatest(n_tiles, F.lit(1)))

        def explode_salts(n_tiles: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), n_tiles - 1))

        major_flags = F.when(in_major, F.lit([False])).otherwise(F.lit([False, True]))
        index = postings.where("indexed").withColumn("major", F.explode(major_flags))
        return (
            key_by_tile(
                postings.withColumn("major", in_major),
                "x",
                assign_salt(n_rows),
                explode_salts(n_cols),
            ),
            key_by_tile(index, "y", explode_salts(n_rows), assign_salt(n_cols)),
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

        Right sets are hash-partitioned, and each left set is replicated once to every partition
        containing one of its candidates. The partition count therefore bounds the replication,
        regardless of how many candidates a set has.
        """
        n_partitions = frames.estimate_task_count(
            self._spark, self._shingles, _VERIFY_SHINGLES
        )
        pairs = materialize(pairs)

        def assign_partition(id_col: str) -> Column:
            return (
                F.pmod(F.xxhash64(id_col), F.lit(n_partitions))
                .cast("int")
                .alias("batch")
            )

        def lookup_sets(id_col: str) -> DataFrame:
            doc_ids = pairs.select(F.col(id_col).alias("doc_id")).distinct()
            return LookupTable(doc_ids, ["doc_id"]).matches_in(self._sets)

        probes = pairs.groupBy(
            F.col("left_id").alias("doc_id"), assign_partition("right_id")
        ).agg(F.collect_list("right_id").alias("partners"))
        build_side = lookup_sets("right_id").select("*", assign_partition("doc_id"))
        combined = probes.join(lookup_sets("left_id"), "doc_id").unionByName(
            build_side, True
        )
        schema = "left_id long, right_id long, overlap long, union long"
        build_side_first = F.col("partners").isNotNull()
        overlaps = frames.map_numbered_groups(
            combined, "batch", n_partitions, _compute_overlaps, schema, build_side_first
        )
        matches = overlaps.where(
            F.col("overlap") * self._whole >= F.col("union") * self._parts
        )
        jaccard = (F.col("overlap") / F.col("union")).alias("jaccard")
        return materialize(matches.select("left_id", "right_id", "overlap", jaccard))


def _assign_duplicate_classes(texts: DataFrame, width: int) -> DataFrame:
    version = F.struct("text_hash", "n_shingles", "fingerprint")
    fingerprints = materialize(
        shingles.fingerprint_shingle_sets(texts, width)
        .groupBy("doc_id")
        .agg(F.min(version).alias("version"), F.count("*").alias("rows"))
        .select("doc_id", "rows", "version.*")
    )
    duplicates = (
        fingerprints.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    labelled = LookupTable(duplicates.drop("copies"), ["fingerprint"]).attach(
        fingerprints, "left"
    )
    return labelled.withColumn("class_id", F.coalesce("class_id", "doc_id")).drop(
        "fingerprint"
    )


def _find_cross_component_shingles(postings: DataFrame) -> DataFrame:
    """Return prefix shingles spanning components, with total and largest-component posting counts."""
    per_component = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("probes"),
        F.count_if("indexed").alias("partners"),
        F.min(F.when(F.col("indexed"), F.col("size"))).alias("smallest"),
    )
    per_shingle = per_component.groupBy("shingle").agg(
        F.sum("probes").alias("probes"),
        F.sum("partners").alias("partners"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("probes", "partners", "component")).alias("top"),
    )
    major_cols = {
        f"major_{name}": F.col("top")[name]
        for name in ("probes", "partners", "component")
    }
    return (
        per_shingle.where("probes > top.probes AND partners > 0")
        .withColumns(major_cols)
        .drop("top")
    )


def _build_signature_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield prefix postings with suffix signatures: one bit per hash bucket, set for odd counts."""
    for batch in batches:
        for rows in arrays.iter_group_slices(
            arrays.from_lists(batch["shared"])[1], _SIGN_SHINGLES
        ):
            sets = batch[rows]
            (shared, offsets), prefix_lengths = (
                arrays.from_lists(sets["shared"]),
                sets["prefix"].to_numpy(),
            )
            set_indices, positions = np.repeat(
                np.arange(len(sets)), prefix_lengths
            ), arrays.concat_ranges(offsets[:-1], prefix_lengths)
            ends = offsets[1:][set_indices]
            postings = {
                name: sets[name].take(set_indices)
                for name in ("doc_id", "size", "component")
            }
            postings |= {"shingle": shared[positions], "rest": ends - positions}
            word_indices = (shared >> 6) % _SUFFIX_WORDS
            bit_masks = 1 << (shared & 63)
            for word in range(_SUFFIX_WORDS):
                parities = np.bitwise_xor.accumulate(
                    np.where(word_indices == word, bit_masks, 0)
                )
                postings[f"suffix_{word}"] = parities[ends - 1] ^ parities[positions]
            yield pa.record_batch(postings)


def _compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each pair's intersection and union sizes. Build rows must precede probe rows."""
    build_sets: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        shared, offsets = arrays.from_lists(batch["shared"])
        right_ids, pair_offsets = arrays.from_lists(batch["partners"])
        results = np.empty((4, len(right_ids)), np.int64)
        sizes = batch["size"].to_pylist()
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            doc_shingles = np.sort(shared[offsets[row] : offsets[row + 1]])
            if pair_offsets[row] == pair_offsets[row + 1]:
                build_sets[doc_id] = sizes[row], doc_shingles
            for pair in range(pair_offsets[row], pair_offsets[row + 1]):
                right_size, right_shingles = build_sets[right_ids[pair]]
                overlap = np.count_nonzero(
                    arrays.find(doc_shingles, right_shingles) >= 0
                )
                results[:, pair] = (
                    doc_id,
                    right_ids[pair],
                    overlap,
                    sizes[row] + right_size - overlap,
                )
        yield pa.record_batch(
            list(results), ["left_id", "right_id", "overlap", "union"]
        )


def _distinct_pairs(df: DataFrame, id_a: Column, id_b: Column) -> DataFrame:
    ordered_ids = F.least(id_a, id_b).alias("left_id"), F.greatest(id_a, id_b).alias(
        "right_id"
    )
    return df.where(id_a != id_b).select(*ordered_ids).distinct()


def _as_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("right_id AS node", "left_id AS parent")


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
