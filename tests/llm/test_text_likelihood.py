import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from shelfcast.llm import text_likelihood
from shelfcast.llm.queries import text_likelihoods
from shelfcast.llm.text_likelihood import fit_suffix_tree
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    write_corpus,
)
from tests.tables import collect_sorted


def generate_sentence(seed):
    """Generate text where predicting the word after "of" requires a two-token context."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(["cup of tea", "Piece of cake", generate_text(seed, 1), "so"], k=20)
    )


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts, fewest):
        self.following = defaultdict(Counter)
        for context, token in (event for text in texts for event in self.events(text)):
            for depth in range(4):
                self.following[context[:depth]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }
        frequent = {
            context for context, total in self.totals.items() if total >= fewest
        } - {()}
        self.candidates = {(), *frequent}
        informative = [
            context for context in frequent if self.divergence(context) >= 0.01
        ]
        self.retained = {
            (),
            *(context[:depth] for context in informative for depth in range(4)),
        }

    @staticmethod
    def events(text):
        tokens = [None] * 3 + (text or "").encode().lower().split() + [None]
        return [
            (tuple(tokens[i - 3 : i][::-1]), tokens[i]) for i in range(3, len(tokens))
        ]

    def chance(self, context, token, left_out=0):
        counts = self.following[context]
        total = self.totals[context] - left_out
        if not context:
            return (counts[token] - left_out + 0.1) / (total + 0.1 * (len(counts) + 1))
        backoff = 4 * len(counts) * self.chance(context[:-1], token, left_out)
        return (counts[token] - left_out + backoff) / (total + 4 * len(counts))

    def divergence(self, context):
        return (
            sum(
                count
                * math.log(
                    self.chance(context, token, 1) / self.chance(context[:-1], token, 1)
                )
                for token, count in self.following[context].items()
            )
            / self.totals[context]
        )

    def score(self, text):
        events = self.events(text)
        suffixes = ({context[:depth] for depth in range(4)} for context, _ in events)
        states = [max(candidates & self.retained, key=len) for candidates in suffixes]
        tokens = [token for _, token in events]
        return (
            len(tokens),
            sum(token in self.following[()] for token in tokens),
            sum(math.log10(self.chance((), token)) for token in tokens),
            sum(map(math.log10, map(self.chance, states, tokens))),
        )


def test_scores_match_reference_when_hot_tokens_span_multiple_lanes(spark):
    train_rows = [(i, generate_sentence(i)) for i in range(150)] + [
        (150, None),
        (150, None),
    ]
    rows = [(i, generate_sentence(i)) for i in range(140, 170)] + EDGE_CASE_ROWS
    min_count = math.ceil(
        0.005 * sum(len(ReferenceSuffixTree.events(text)) for _, text in train_rows)
    )
    model = fit_suffix_tree(
        make_documents(spark, train_rows).repartition(3), min_count=min_count, shards=9
    )
    reference = ReferenceSuffixTree([text for _, text in train_rows], min_count)
    assert (b"of", b"cup") in reference.retained
    assert (
        model.contexts().count() + 1
        == len(reference.retained)
        < len(reference.candidates)
    )
    assert model.shard_tokens.max() > 1.5 * model.shard_tokens.mean()
    expected = sort_rows((doc_id, *reference.score(text)) for doc_id, text in rows)
    assert collect_sorted(model.score(make_documents(spark, rows))) == list(
        map(pytest.approx, expected)
    )


def test_rare_informative_context_is_retained(spark):
    filler = [(i, "so " * 10_000) for i in range(20)]
    model = fit_suffix_tree(
        make_documents(spark, [*filler, *[(20, "so earl grey so")] * 3])
    )
    forward, reverse = collect_sorted(
        model.score(make_documents(spark, [(1, "earl grey"), (2, "grey earl")]))
    )
    assert forward[3] == pytest.approx(reverse[3])
    assert forward[4] > reverse[4] + 4


def test_default_pruning_uses_only_divergence(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "_RANKED_WORDS", 20)
    rows = [
        (i, f"{generate_sentence(i)} {generate_text(i % 70, 30)}") for i in range(120)
    ]
    model = fit_suffix_tree(make_documents(spark, rows[:100]).repartition(3), shards=16)
    reference = ReferenceSuffixTree([text for _, text in rows[:100]], fewest=1)
    assert model.routing.lanes > model.routing.shards
    assert model.contexts().count() + 1 == len(reference.retained)
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert collect_sorted(model.score(make_documents(spark, rows))) == list(
        map(pytest.approx, expected)
    )


def test_contexts_improve_scores_on_held_out_documents(spark, tmp_path):
    docs_df = make_documents(spark, [(i, generate_sentence(i)) for i in range(100)])
    scores = text_likelihoods(
        spark, write_corpus(tmp_path, documents=docs_df)
    ).toPandas()
    assert scores.held_out.tolist() == [
        crc32(b"%d" % doc_id) % 10 == 0 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].all()


def test_model_fitted_on_empty_corpus_scores_zero(spark):
    model = fit_suffix_tree(make_documents(spark, []))
    assert collect_sorted(model.score(make_documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0)
    ]
    assert model.score(make_documents(spark, [])).collect() == []


def test_scoring_shuffles_each_lane_once_in_batches(spark, monkeypatch):
    rows = [(i, f"{generate_sentence(i)} {generate_text(i, 30)}") for i in range(20)]
    model = fit_suffix_tree(make_documents(spark, rows), shards=4)
    lane_batches = []
    with_tree = text_likelihood._with_tree

    def with_tree_spy(*args):
        batch_df = with_tree(*args)
        lane_batches.append({lane for (lane,) in collect_sorted(batch_df, "lane")})
        return batch_df

    monkeypatch.setattr(text_likelihood, "_with_tree", with_tree_spy)
    reference = ReferenceSuffixTree([text for _, text in rows], fewest=2)
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert collect_sorted(model.score(make_documents(spark, rows))) == list(
        map(pytest.approx, expected)
    )
    assert sorted(lane for batch in lane_batches for lane in batch) == list(
        range(model.routing.lanes)
    )
    assert max(map(len, lane_batches)) <= math.ceil(model.routing.lanes / 2)
