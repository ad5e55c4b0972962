"""Near-duplicate document clustering using MinHash LSH with sequential Bayesian verification.

1. Documents with identical shingle sets are deduplicated.
2. Documents that share a signature band become candidate pairs. The Bayesian test prunes them using
   signatures only, and the remaining pairs are grouped into candidate clusters.
3. Full shingle sets are materialised only for members of those clusters. Within a cluster, every
   pair that passes the test and is not yet connected is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.batches import iter_text_slices
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import BAND_HASHES, MinHash
from shelfcast.llm.staging import (
    DOC_ID,
    ROW_KEY,
    join_staged,
    stage,
    join_staged_results,
)
from shelfcast.llm.tiles import Tiling
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.sources.scratch import ScratchFolder


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. Documents are connected if the Jaccard
    similarity of their shingle sets reaches the threshold of ``minhash`` (five-word shingles and
    0.8 by default). ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``.

    Null, empty and blank texts have no shingles and never match. Rows that share an id count as one
    document, with the edges of all its texts. A row with a null id never matches, has a null
    component and is kept. Other columns are ignored, and empty input gives empty output.
    """
    sketches, components = _cluster_documents(docs, minhash or MinHash(), tiling)
    return project(
        join_staged(sketches, components, ["doc_id"], "left"),
        "doc_id",
        "n_shingles",
        component_id="coalesce(component_id, doc_id)",
        kept="component_id is null",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, deduplicated by id and text."""
    sketches, components = _cluster_documents(docs, minhash or MinHash(), tiling)
    canonical_docs = join_staged_results(
        docs, components, "left_anti", doc_id=DOC_ID
    ).select("doc.*")
    duplicate_keys = stage(
        aggregate(sketches, ["row_key"], copies="count(*)").filter("copies > 1")
    )
    if duplicate_keys.isEmpty():
        return canonical_docs
    joined = join_staged_results(
        canonical_docs, duplicate_keys, "left", row_key=ROW_KEY
    )
    deduped = aggregate(
        joined.filter("copies > 1"), ["row_key"], doc="min_by(doc, to_json(doc))"
    )
    return (
        joined.filter("copies is null").select("doc.*").union(deduped.select("doc.*"))
    )


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, tiling: Tiling
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches and component assignments, omitting each component's smallest id."""
    texts = project(docs, "text", doc_id=DOC_ID, row_key=ROW_KEY)
    schema = (
        "doc_id long, row_key long, n_shingles long, set_key binary, signature binary"
    )
    sketches = stage(
        texts.mapInArrow(partial(_compute_signatures, minhash=minhash), schema)
    )
    # Cap the file count: none of the many intermediate tables is much larger than the corpus.
    max_files = max(
        len(sketches.inputFiles()), docs.sparkSession.sparkContext.defaultParallelism
    )
    with ScratchFolder(docs.sparkSession, max_files=max_files) as scratch:
        valid_sketches = sketches.filter("n_shingles > 0 and doc_id is not null")
        agg_exprs = {
            "doc_id": "min(doc_id)",
            "signature": "first(signature)",
            "copies": "count(*)",
        }
        unique_sketches = scratch.stage(
            aggregate(valid_sketches, ["set_key"], **agg_exprs)
        )
        duplicate_sets = project(
            unique_sketches.filter("copies > 1"), "set_key", other="doc_id"
        )
        exact_matches = join_staged(
            valid_sketches, duplicate_sets, ["set_key"], "inner", salt_by="doc_id"
        )

        buckets = _find_candidate_buckets(unique_sketches, minhash, scratch)
        candidate_edges = tiling.spanning_links(buckets, minhash.plausible, scratch)
        clusters = _with_shingle_sets(
            connected_components(candidate_edges, scratch), texts, minhash, scratch
        )
        verified_edges = tiling.spanning_links(clusters, minhash.verified, scratch)
        edges = verified_edges.unionByName(exact_matches.select("doc_id", "other"))
        return sketches, stage(connected_components(edges, scratch))


def _find_candidate_buckets(
    unique_sketches: DataFrame, minhash: MinHash, scratch: ScratchFolder
) -> DataFrame:
    """Return the members and signatures of each LSH bucket with more than one document."""
    band_hash = (
        f"xxhash64(band, substring(signature, band * {BAND_HASHES} + 1, {BAND_HASHES}))"
    )
    bucket_keys = (
        f"explode(transform(sequence(0, {minhash.bands - 1}), band -> {band_hash}))"
    )
    entries = project(unique_sketches, "doc_id", group=bucket_keys)
    shared_buckets = scratch.stage(
        entries.groupBy("group").count().filter("count > 1").select("group")
    )
    members = join_staged(
        entries, shared_buckets, ["group"], "left_semi", salt_by="doc_id"
    )
    with_signatures = members.join(
        unique_sketches.select("doc_id", "signature"), "doc_id"
    )
    return scratch.stage(assign(with_signatures, n_bytes=str(minhash.size)))


def _with_shingle_sets(
    clusters: DataFrame, texts: DataFrame, minhash: MinHash, scratch: ScratchFolder
) -> DataFrame:
    members = project(
        clusters, doc_id="explode(array(doc_id, component_id))", group="component_id"
    )
    members = scratch.stage(members.distinct())
    members = join_staged(texts.drop("row_key"), members, ["doc_id"], "inner")
    schema = "group long, doc_id long, n_bytes long, shingles binary, signature binary"
    return scratch.stage(
        members.mapInArrow(partial(_compute_shingle_sets, minhash=minhash), schema)
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        shingle_sets = minhash.shingle_sets(texts)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "row_key": rows["row_key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_key": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "signature": [minhash.signature(shingles) for shingles in shingle_sets],
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        shingle_sets = minhash.shingle_sets(texts)
        yield pa.record_batch(
            {
                "group": rows["group"],
                "doc_id": rows["doc_id"],
                "n_bytes": [shingles.nbytes for shingles in shingle_sets],
                "shingles": [shingles.tobytes() for shingles in shingle_sets],
                "signature": [minhash.signature(shingles) for shingles in shingle_sets],
            }
        )
