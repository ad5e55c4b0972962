import numpy as np
import pytest

from shelfcast.llm.fingerprints import Fingerprinter
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, assert_preserves_columns, make_documents


def compute_similarities(spark, fingerprinter, pairs):
    df = create_small_dataframe(spark, pairs, "one string, other string")
    df = fingerprinter.add_to(fingerprinter.add_to(df, "one", "a"), "other", "b")
    return np.array(
        [row[0] for row in df.select(fingerprinter.likeness("a", "b")).collect()]
    )


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_is_unbiased_for_sparse_and_dense_bins(spark, bits):
    shingle_counts = [(0, 1), (2, 1), (12, 24), (600, 100)]
    pairs = []
    for n_shared, n_unique in shingle_counts:
        for trial in range(25):
            words = [f"w{trial}x{i}" for i in range(n_shared + 2 * n_unique + 4)]
            pairs.append((" ".join(words[:-n_unique]), " ".join(words[n_unique:])))
    estimates = compute_similarities(spark, Fingerprinter(bits=bits), pairs).reshape(
        len(shingle_counts), -1
    )
    exact_jaccard = [
        n_shared / (n_shared + 2 * n_unique) for n_shared, n_unique in shingle_counts
    ]
    assert estimates.mean(axis=1) == pytest.approx(exact_jaccard, abs=0.04)
    assert estimates.std(axis=1).max() < 0.09


def test_similarity_normalises_case_and_whitespace_and_uses_full_text(spark):
    words = [f"w{i}" for i in range(30_000)]
    pairs = [
        ("A b", " a\nB "),
        (None, " "),
        (" ".join(words), " ".join(words[:20_000])),
        ("", "a"),
    ]
    assert compute_similarities(spark, Fingerprinter(), pairs) == pytest.approx(
        [1, 1, 2 / 3, 0], abs=0.1
    )


def test_edge_case_rows_get_fixed_size_fingerprints_without_python_udfs(spark, capsys):
    df = Fingerprinter(bins=64, bits=2).add_to(
        make_documents(spark, EDGE_CASE_ROWS).repartition(2)
    )
    assert [len(row.fingerprint) for row in df.collect()] == [16] * len(EDGE_CASE_ROWS)
    assert_preserves_columns(df, replaced=["fingerprint"])
    df.explain()
    assert "Python" not in capsys.readouterr().out
    assert Fingerprinter().add_to(make_documents(spark, [])).collect() == []
