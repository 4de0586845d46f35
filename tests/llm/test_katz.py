from collections import Counter, defaultdict
from math import log10

import pytest

from martkit.llm import katz

TEXTS = ["the cat sat", "The cat ran to the cat", "a dog sat", "the dog", "a a a a a a a a a a", None, "", "the cat sat on a mat"]
ASKED = ["the cat sat", "the zebra", "", None, "A dog  ran\n", "the zebra sat on the cat", "a a a zebra a"]


class _ByHand:
    """The recursion over plain dictionaries, for every word that may follow."""

    def __init__(self, texts, order):
        self.order, self.counts = order, [defaultdict(Counter) for _ in range(order)]
        for text in texts:
            tokens = self.tokens(text)
            for i in range(order - 1, len(tokens)):
                for k in range(order):
                    self.counts[k][tuple(tokens[i - k : i])][tokens[i]] += 1
        self.words = [*self.counts[0][()], "?"]  # the last one stands for all unknown words
        frequency = [Counter(n for after in c.values() for n in after.values()) for c in self.counts]
        self.factors = [[0, *katz.discounts(f)] for f in frequency]

    def tokens(self, text):
        return ["<"] * (self.order - 1) + (text or "").lower().split() + [">"]

    def after(self, context):
        """The probability of every word after a context."""
        k, counts = len(context), self.counts[len(context)].get(context, Counter())
        total, less = sum(counts.values()), self.factors[k]
        lower = self.after(context[1:]) if k else None
        if not total:
            return lower
        p = {w: n * (less[n] if n < len(less) else 1) / total for w, n in counts.items()}
        if k == 0:
            spare = max(1 - sum(p.values()), 1 / (total + 1))
            return {w: v * (1 - spare) / sum(p.values()) for w, v in p.items()} | {"?": spare}
        if sum(p.values()) > 1 - 1e-9:
            p = {w: v * total / (total + 1) for w, v in p.items()}
        weight = (1 - sum(p.values())) / (1 - sum(lower[w] for w in p))
        return {w: p[w] if w in p else weight * lower[w] for w in self.words}

    def score(self, text):
        tokens, total = self.tokens(text), 0.0
        for i in range(self.order - 1, len(tokens)):
            p = self.after(tuple(tokens[i - self.order + 1 : i]))
            total += log10(p.get(tokens[i], p["?"]))
        return total


@pytest.mark.parametrize("order", [1, 2, 3])
def test_probabilities_by_hand_sum_to_one(order):
    model = _ByHand(TEXTS, order)
    for counts in model.counts:
        for context in counts:
            assert sum(model.after(context).values()) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("size", [25, 10_000])
def test_scores_equal_the_recursion_by_hand(spark, order, size):
    rows = [(i, t, True, "x") for i, t in enumerate(TEXTS)] + [(100 + i, t, False, "x") for i, t in enumerate(ASKED)] + [(None, "the cat", None, "x")]
    df = spark.createDataFrame(rows, "id long, text string, learn boolean, score string").coalesce(2)
    got = katz.score_texts(df, "id", order=order, block_bytes=size, part_tokens=9).collect()
    assert len(got) == len(rows)
    model = _ByHand(TEXTS, order)
    single = model.counts[0][()]
    texts = {row[0]: row[1] for row in rows}
    for r in got:
        own = model.tokens(texts[r.id])[order - 1 :]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in single for w in own), sum(single.values()))
        assert r.base_score == pytest.approx(sum(log10((single[w] + 1) / (sum(single.values()) + len(single) + 1)) for w in own))
        assert r.score == pytest.approx(model.score(texts[r.id]))


def test_discounts_follow_the_estimate_where_frequencies_fall():
    falling = {1: 1000, 2: 350, 3: 180, 4: 110, 5: 75, 6: 54}
    kept = 6 * 54 / 1000
    assert katz.discounts(falling)[0] == pytest.approx((2 * 350 / 1000 - kept) / (1 - kept))
    assert all(0 < d < 1 for d in katz.discounts(falling) + katz.discounts({}) + katz.discounts({1: 3, 2: 9}))


def test_no_training_texts_and_no_texts(spark):
    df = spark.createDataFrame([("x", "a b", False), ("x", "a b", False)], "id string, text string, learn boolean")
    assert [(r.n_tokens, r.n_known, r.score) for r in katz.score_texts(df, "id").collect()] == [(3, 0, 0)] * 2
    assert katz.score_texts(df.limit(0), "id").collect() == []
