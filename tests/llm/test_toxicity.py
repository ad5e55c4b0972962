"""All toxic examples are synthetic test data, using both real and invented insults."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.toxicity import fit_toxicity_model
from shelfcast.llm.toxicity_features import (
    FEATURES,
    MAX_VOTES,
    STEM_LENGTHS,
    Lexicon,
    NormalisedTexts,
)
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_documents,
    sort_rows,
    generate_text,
)
from tests.tables import collect_sorted

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_post(doc_id):
    """Generate a post, inserting variants of an invented insult into every fourth one."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 60).split()
    for _ in range(3 * (doc_id % 4 == 0)):
        words.insert(
            rng.randrange(60), f"grump{rng.choice('aeiou')}{rng.choice('lmnrst')}"
        )
    return " ".join(words)


def test_features_detect_obfuscated_and_directed_insults():
    lexicon = Lexicon(
        pd.Index([], dtype="int64"), np.zeros(0), np.zeros(0), toxic_share=0.1
    )
    texts = ["YOU id1ot!!!", "sooo an idiot", "you", ""]
    features = pd.DataFrame(lexicon.features(texts), columns=FEATURES)
    assert features.peak_hits.tolist() == [1, 1, 0, 0]
    assert (features.addressed_density > 0).tolist() == [True, False, False, False]
    assert (features.stretch_rate > 0).tolist() == [False, True, False, False]
    first_row_rates = features.loc[
        0, ["capital_rate", "exclamation_rate", "lookalike_rate"]
    ]
    assert first_row_rates.tolist() == pytest.approx([3 / 13, 3 / 13, 1 / 13])
    assert not features.loc[3].any()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=6), max_size=25), max_size=3)
)
def test_votes_count_distinct_stem_variants_per_text(texts):
    normalised = NormalisedTexts([" ".join(words) for words in texts])
    for length, (positions, terms) in zip(
        STEM_LENGTHS, list(normalised.terms())[1:], strict=True
    ):
        stemmable_words = [
            [word for word in words if len(word) > length] for words in texts
        ]
        expected = [
            min(
                len({other for other in words if other[:length] == word[:length]}),
                MAX_VOTES,
            )
            for words in stemmable_words
            for word in words
        ]
        votes, is_first = normalised.votes(positions, terms)
        assert votes.tolist() == expected
        assert is_first.sum() == sum(
            len({word[:length] for word in words}) for words in stemmable_words
        )


def test_model_generalises_despite_label_noise(spark):
    docs_df = make_documents(
        spark, [(doc_id, generate_post(doc_id)) for doc_id in range(400)]
    )
    labels = [
        (doc_id, int((doc_id % 4 == 0) != (doc_id % 29 == 0))) for doc_id in range(300)
    ]
    filtered_df = fit_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    ).drop_toxic(docs_df)
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted(filtered_df.where("doc_id >= 300"), "doc_id")
    }
    assert len(retained_ids ^ {doc_id for doc_id in range(300, 400) if doc_id % 4}) <= 3


def test_classifies_unseen_posts_and_scores_edge_case_rows(spark):
    rows = [(doc_id, generate_post(doc_id)) for doc_id in range(300)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(0, 1), (None, 1), (201, None), (-1, 0), (9999, 1)]
    docs_df = make_documents(spark, [*rows, *EDGE_CASE_ROWS])
    model = fit_toxicity_model(
        docs_df,
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
        max_training_docs=150,
    )

    scored_df = model.score(docs_df)
    scores = dict(collect_sorted(scored_df, "doc_id", "toxicity"))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[-1] == scores[-2]
    )
    assert np.mean([scores[doc_id] for doc_id in range(200, 300)]) == pytest.approx(
        0.25, abs=0.03
    )
    assert_preserves_columns(scored_df, replaced=["toxicity"])
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_rows(
        [*(r for r in rows if r[0] % 4), *EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 1)], 1)], ids=["none", "one class"]
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs_df = make_documents(spark, [(1, "a"), (2, None)])
    model = fit_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert collect_sorted(model.score(docs_df), "toxicity") == [(score,)] * 2
    assert model.score(make_documents(spark, [])).collect() == []
