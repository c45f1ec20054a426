"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalised text.

The weights of the matched terms are summed and divided by the text length, so a single offensive
word does not flag a long document. Terms inside an exception phrase are ignored. Labelled data, if
available, is used to add terms in any language to the lexicon and to fit the weights.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.batches import map_texts
from fleetwake.llm.folding import fold, matches_spelling, skeleton
from fleetwake.llm.sampling import sample_per_label
from fleetwake.workspace import materialize_compacted


class Lexicon(NamedTuple):
    """Weighted words and phrases, plus exception phrases in which they are harmless.

    A term that ends in ``*`` is a stem and matches every word with that prefix. A term of
    weight w, occurring once per hundred words, gives the score 1 - exp(-w).
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Seed lexicon of strong and mild English insults, with exceptions for harmless uses.
ENGLISH_INSULTS = Lexicon(
    dict.fromkeys(
        """asshole*,bastard*,bitch*,cretin*,dumbass*,fuck*,go to hell,idiot*,imbecile*,jackass*,\
kill yourself,moron*,piece of shit,scumbag*""".split(
            ","
        ),
        1.5,
    )
    | dict.fromkeys("dumb,jerk,loser,losers,scum,shit,shut up,stupid".split(","), 0.5),
    "dumb luck,dumb waiter,idiot proof,idiot savant,jerk chicken,knee jerk,pond scum".split(
        ","
    ),
)

# Smoothing term added to every word count, so very short texts do not get extreme densities.
_PADDING_WORDS = 20
_WORD_CACHE_SIZE = 2**18
_STEM_LENGTHS = range(4, 9)
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 8
# L1 and L2 regularisation strengths: the penalty gradient at weight w is base + growth * w.
_PENALTY_BASE, _PENALTY_GROWTH = 0.1, 1.0
_FIT_ITERATIONS = 300


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``score`` (0 to 1) and sorted matched ``terms`` for every row.

    Overlapping terms all count. Null or empty texts and texts without matches score 0; long texts
    are not truncated. Duplicate rows and nulls in ``keep`` columns are preserved, empty input
    returns no rows, and an output column replaces a ``keep`` column of the same name. No shuffle
    is needed.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    if min(weights, default=0) < 0:
        raise ValueError("weights cannot be negative; list harmless uses as exceptions")

    def make_scorer():
        matcher = Matcher(terms, lexicon.exceptions)

        def score_batch(texts: pa.Array):
            densities = [matcher.densities(text) for text in texts.to_pylist()]
            raw_scores = [
                sum(weights[i] * density for i, density in matches.items())
                for matches in densities
            ]
            matched_terms = [
                sorted(terms[term_id] for term_id in matches) for matches in densities
            ]
            return 1 - np.exp(-np.array(raw_scores, float)), matched_terms

        return score_batch

    return map_texts(docs, keep, "score double, terms array<string>", make_scorer)


def learn_lexicon(
    labelled_docs: DataFrame,
    base_lexicon: Lexicon = ENGLISH_INSULTS,
    sample_rows: int = 16_000,
    max_terms: int = 3_000,
) -> Lexicon:
    """Extend ``base_lexicon`` using the ``text`` and 0/1 ``toxic`` columns of ``labelled_docs``.

    At most ``sample_rows`` distinct texts are used, up to half of them toxic. The ``max_terms``
    words and stems most typical of the toxic ones become candidates. Their weights maximise the
    likelihood of the labels, with regularisation that drops redundant terms.
    Terms of ``base_lexicon`` that are absent from the sample keep their weights. Rows with a null
    label or no text are ignored.
    """
    examples = labelled_docs.select(
        (F.col("toxic").cast("int") == 1).alias("label"), "text"
    )
    sample = sample_per_label(examples, sample_rows)
    terms = list(
        dict.fromkeys([*base_lexicon.weights, *_select_toxic_terms(sample, max_terms)])
    )

    def make_feature_extractor():
        matcher = Matcher(terms, base_lexicon.exceptions)
        return lambda texts: [
            [list(matcher.densities(t).items()) for t in texts.to_pylist()]
        ]

    schema = "found array<struct<term int, density double>>"
    features = map_texts(
        sample, ["label", "draw"], schema, make_feature_extractor
    ).toArrow()
    features = features.sort_by([("draw", "ascending"), ("label", "ascending")])
    fitted = {
        terms[term_id]: weight for term_id, weight in _fit_weights(features).items()
    }
    weights = {**base_lexicon.weights, **fitted}
    return Lexicon(
        {term: weight for term, weight in weights.items() if weight},
        base_lexicon.exceptions,
    )


class TextNormaliser:
    """Normalises texts word by word, using a bounded LRU cache."""

    def __init__(self):
        self._fold = lru_cache(_WORD_CACHE_SIZE)(fold)

    def folded(self, text: str) -> str:
        """Return the normalised words of ``text``, with one space before, between and after."""
        return " " + "".join(map(self._fold, text.split()))


class Matcher(TextNormaliser):
    """Finds terms and exception phrases in one pass over the skeleton of a normalised text."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        super().__init__()
        self._skeletons = np.arange(0x110000, dtype=np.uint32)
        # All accented letters that could obfuscate a word are below U+2000.
        self._skeletons[:0x2000] = [ord(skeleton(chr(code))) for code in range(0x2000)]
        entries = defaultdict(list)
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            spelling = self.folded(phrase)
            spelling = spelling.rstrip() if phrase.endswith("*") else spelling
            if spelling.strip():
                entries[self._skeleton(spelling)].append((term_id, spelling))
        self._automaton = ahocorasick.Automaton()
        for key, candidates in entries.items():
            self._automaton.add_word(key, candidates)
        self._automaton.make_automaton()

    def densities(self, text: str) -> dict[int, float]:
        """Return occurrences per hundred words by term index, excluding those inside exceptions."""
        normalised = self.folded(text)
        matches = []
        exception_positions = set()
        for last, candidates in (
            self._automaton.iter(self._skeleton(normalised)) if self._automaton else ()
        ):
            for term_id, spelling in candidates:
                # Exclude the surrounding spaces, which adjacent matches may share.
                start = last + 1 - len(spelling)
                span = range(start + 1, start + len(spelling.rstrip()))
                if not matches_spelling(normalised[start : last + 1], spelling):
                    continue
                if term_id is None:
                    exception_positions.update(span)
                else:
                    matches.append((term_id, span))
        counts = Counter(
            term_id
            for term_id, span in matches
            if not exception_positions.issuperset(span)
        )
        n_words = normalised.count(" ") - 1 + _PADDING_WORDS
        return {term_id: 100 * count / n_words for term_id, count in counts.items()}

    def _skeleton(self, normalised: str) -> str:
        code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
        return self._skeletons.take(code_points).tobytes().decode("utf-32-le")


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select words and stems that are far more frequent in toxic texts than in clean ones.

    Terms are ranked by votes. Each toxic text splits one vote among its distinct words, so rare
    words from a long text with many near-duplicates do not dominate the ranking.
    """

    def make_tokenizer():
        normaliser = TextNormaliser()
        return lambda texts: [
            [list({*normaliser.folded(t).split()}) for t in texts.to_pylist()]
        ]

    is_toxic, word = F.col("label"), F.col("word")
    vote = F.when(
        is_toxic, F.floor(F.try_divide(F.lit(10**9), F.size("words")))
    ).otherwise(0)
    occurrences = map_texts(
        sample, ["label"], "words array<string>", make_tokenizer
    ).select(is_toxic, vote.alias("vote"), F.explode("words").alias("word"))
    aggregations = {
        "toxic": F.count_if(is_toxic),
        "clean": F.count_if(~is_toxic),
        "votes": F.sum("vote"),
    }
    word_stats = occurrences.groupBy("word").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    word_stats = materialize_compacted(word_stats)
    sum_exprs = [F.sum(name).alias(name) for name in aggregations]
    totals = word_stats.agg(*sum_exprs).first()
    if not totals.toxic or not totals.clean:
        return []

    stems = [
        F.when(F.length(word) >= n, F.concat(word[1:n], F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    terms = word_stats.withColumn(
        "term", F.explode(F.array_compact(F.array(word, *stems)))
    )
    lift = F.col("toxic") / totals.toxic / ((F.col("clean") + 1) / totals.clean)
    first_word = F.min(F.when(F.col("toxic") > 0, word)).alias("first_word")
    candidates = terms.groupBy("term").agg(*sum_exprs, first_word)
    candidates = candidates.filter(
        (F.col("toxic") >= _MIN_TOXIC_TEXTS) & (lift >= _MIN_LIFT)
    )
    # Among terms matching the same toxic occurrences, the most specific risks the fewest false positives.
    most_specific = F.max(
        F.struct(~F.col("term").endswith("*"), F.length("term"), "term")
    )["term"]
    equivalent_terms = candidates.groupBy("first_word", "toxic", "votes")
    top_terms = (
        equivalent_terms.agg(most_specific.alias("term"))
        .orderBy(F.desc("votes"), "term")
        .limit(max_terms)
    )
    return top_terms.toArrow()["term"].to_pylist()


def _fit_weights(features: pa.Table) -> dict[int, float]:
    """Fit a weight for each term that occurs in the sample, keyed by term index.

    The log-likelihood is concave in the weights. At the optimum, each term's gradient from toxic
    texts equals its density in clean texts plus the penalty gradient. Multiplicative updates
    converge to that point and keep the weights non-negative.
    """
    matches = features["found"].combine_chunks()
    text_idx = pc.list_parent_indices(matches).to_numpy()
    term_ids, term_idx = np.unique(
        matches.flatten().field("term").to_numpy(), return_inverse=True
    )
    density = matches.flatten().field("density").to_numpy()
    is_toxic = features["label"].to_numpy()[text_idx]
    linear_cost = _PENALTY_BASE + np.bincount(term_idx, density * ~is_toxic)
    weights = np.full(len(term_ids), 0.1)
    for _ in range(_FIT_ITERATIONS):
        raw_scores = np.clip(
            np.bincount(text_idx, weights[term_idx] * density), 1e-9, 50
        )
        toxic_gradient = np.bincount(
            term_idx, density * is_toxic / np.expm1(raw_scores)[text_idx]
        )
        weights *= np.clip(
            np.sqrt(toxic_gradient / (linear_cost + _PENALTY_GROWTH * weights)),
            0.8,
            1.25,
        )
    return dict(zip(term_ids.tolist(), weights.round(3).tolist()))
