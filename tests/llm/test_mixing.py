import math
from itertools import accumulate

import pytest

from shelfcast.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, assert_preserves_columns, make_documents
from tests.tables import collect_sorted


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def compute_quantile(mean, uniform):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(9999)
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > uniform)

    cases = [
        (mean, u)
        for mean in (0.01, 1.0, 7.5, 2000.0)
        for u in (1e-9, 0.3, 0.7, 0.999999)
    ]
    df = create_small_dataframe(spark, cases, "mean double, uniform double")
    quantiles_df = df.selectExpr("*", f"{poisson_quantile('mean', 'uniform')} as n")
    assert collect_sorted(quantiles_df) == [
        (*case, compute_quantile(*case)) for case in cases
    ]


def test_mix_matches_source_weights_with_deterministic_global_order(spark):
    sources = ["big"] * 6 + ["small", None, "unlisted"]
    rows = [(n, "x" * (20 + n % 7), None, sources[n % 9]) for n in range(9000)]
    docs = make_documents(spark, rows)
    rates_df = compute_sampling_rates(
        docs, {"big": 1, "small": 2, None: 1, "absent": 5}, epochs=2
    )
    mixed_pdf = (
        mix_sources(docs, rates_df)
        .select("doc_id", "source", "n_chars", "shuffle_key")
        .toPandas()
    )

    chars_by_source = (
        mixed_pdf.fillna({"source": "null"}).groupby("source").n_chars.sum()
    )
    total_chars = 2 * sum(len(row[1]) for row in rows)
    expected = {
        "big": total_chars / 4,
        "null": total_chars / 4,
        "small": total_chars / 2,
    }
    assert chars_by_source.to_dict() == pytest.approx(expected, rel=0.05)
    copy_counts = mixed_pdf[mixed_pdf.source == "small"].doc_id.value_counts()
    assert copy_counts.var() == pytest.approx(copy_counts.mean(), rel=0.15)
    assert mixed_pdf.shuffle_key.is_monotonic_increasing
    repartitioned_pdf = (
        mix_sources(docs.repartition(3), rates_df).select("doc_id").toPandas()
    )
    assert repartitioned_pdf.doc_id.equals(mixed_pdf.doc_id)


def test_samples_edge_case_rows(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (1, "", None, "weightless")])
    rates_df = compute_sampling_rates(docs, epochs=20)
    assert collect_sorted(rates_df, "source", "rate") == [(None, 20), ("weightless", 0)]
    mixed_df = mix_sources(docs, rates_df)
    assert set(collect_sorted(mixed_df, "doc_id", "text")) == set(EDGE_CASE_ROWS)
    assert_preserves_columns(mixed_df, replaced=["rate"])


def test_empty_corpus_returns_empty_mix_and_invalid_weights_raise(spark):
    docs = make_documents(spark, [])
    assert mix_sources(docs, compute_sampling_rates(docs)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        compute_sampling_rates(docs, {"a": -1})
