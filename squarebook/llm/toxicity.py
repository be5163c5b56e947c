"""Length-normalised toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalised text."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from squarebook.llm.adam import Adam
from squarebook.llm.folding import normalize_words
from squarebook.llm.frames import (
    broadcast_if_small,
    doc_id,
    doc_key,
    drop_by_key,
    small_arrow_batches,
    text_bytes,
)
from squarebook.llm.shingles import shingle_hashes, word_hashes
from squarebook.llm.words import (
    LOWER_ALPHANUMERIC,
    Words,
    counts_to_offsets,
    text_chunks,
)
from squarebook.operators.lookup import fits_broadcast, prefilter_by_keys
from squarebook.tuning import checkpoint_reliably

THRESHOLD = 0.3

_TEXT_KEY = ["doc_id", "text_hash"]
_SHINGLE_WORDS = 3
_CLUSTER_WEIGHT_SCALE = 1 << 24
_STEM_LENGTHS = range(4, 8)
_MAX_TERM_LENGTH = 64
_FITTING_STEPS = 400
_PRIOR_REGULARIZATION = 0.02
_WEIGHT_PENALTY = 0.02


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights. A term is a word, a phrase, or a stem such as ``idiot*``.

    The log-odds of a text are ``bias`` plus its weighted matches per hundred words, with ``padding_words`` added to
    the word count for smoothing. Matches contained in one of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0
    padding_words: int = 100


# Common English insults, words often used as insults, and phrases in which they are harmless.
_INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "dumbass*",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "scumbag*",
)
_RUDE_WORDS = (
    "clown",
    "disgusting",
    "dumb",
    "garbage",
    "jerk",
    "loser",
    "pathetic",
    "scum",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
_HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
)
ENGLISH_INSULTS = Lexicon(
    dict.fromkeys(_INSULTS, 6.0) | dict.fromkeys(_RUDE_WORDS, 4.0), _HARMLESS_PHRASES
)


class Matcher:
    """Matches all of a lexicon's terms and exceptions in a single pass using an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._weights = list(lexicon.weights.values())
        self._automaton = ahocorasick.Automaton()
        entries = [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]
        # Normalisation maps 1 to i, but 1 can also stand for l. Exact spellings are added last to take precedence.
        for index, term in [
            *((index, term.replace("l", "1")) for index, term in entries),
            *entries,
        ]:
            if pattern := " ".join(normalize_words(term)):
                whole_word = not term.endswith("*")
                self._automaton.add_word(
                    f" {pattern}{' ' * whole_word}", (index, len(pattern), whole_word)
                )
        self._automaton.make_automaton()

    def rates(self, text: bytes) -> dict[int, float]:
        """Return matches per hundred words in ``text``, excluding exceptions, keyed by lexicon term index."""
        words = normalize_words(text.decode(errors="replace"))
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = [
            (end - whole_word, end - whole_word - length, index)
            for end, (index, length, whole_word) in matches
        ]
        exceptions = sorted(
            (end, start) for end, start, index in spans if index is None
        )
        earliest_start = [
            *accumulate(
                (start for _, start in reversed(exceptions)), min, initial=math.inf
            )
        ][::-1]
        counts = Counter(
            index
            for end, start, index in spans
            if earliest_start[bisect_left(exceptions, (end,))] > start
        )
        return {
            index: 100 * count / (len(words) + self._lexicon.padding_words)
            for index, count in counts.items()
        }

    def score(self, text: bytes) -> float:
        """Return the probability that ``text`` is toxic."""
        weighted_sum = sum(
            self._weights[index] * rate for index, rate in self.rates(text).items()
        )
        return float(_sigmoid(self._lexicon.bias + weighted_sum))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Return (doc_id, score) for each row of ``docs``, scoring its full text. Null and empty texts have no matches."""
    return docs.select(doc_id(), _score_column(lexicon).alias("score"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``. Each row is scored independently on its own text."""
    with small_arrow_batches(docs.sparkSession):
        toxic_keys = checkpoint_reliably(
            docs.filter(_score_column(lexicon) >= threshold)
            .select(doc_key())
            .distinct()
        )
    return drop_by_key(docs, doc_key(), toxic_keys)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_INSULTS,
    min_support: int = 3,
    min_lift: float = 8.0,
    max_terms: int = 20_000,
    sample_rows: int = 30_000,
    terms_per_row: int = 100,
) -> Lexicon:
    """Extend and reweight ``seed_lexicon`` using ``labels`` (doc_id, toxic 0/1).

    Texts are deduplicated per label, so exact duplicates have no effect. Words and stems are counted over all remaining
    texts. Candidates need ``min_support`` occurrences in toxic texts and a toxic-to-clean frequency ratio of at least
    ``min_lift``, either per text or per near-duplicate cluster, so that a large cluster cannot mask a term.

    A logistic regression then fits weights for the top ``max_terms`` candidates on at most ``sample_rows`` texts. Texts
    that match more than ``terms_per_row`` terms, as many near-duplicates of one toxic text do, are downsampled
    proportionally to bound the size of the sample.

    Null ids and labels are ignored, and an id with both labels is treated as toxic. Returns ``seed_lexicon`` if either
    class has no examples.
    """
    is_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    doc_labels = checkpoint_reliably(
        labels.dropna(subset=["doc_id", "toxic"]).groupBy(doc_id()).agg(is_toxic)
    )
    texts = docs.select(doc_id(), text_bytes()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    keys = prefilter_by_keys(texts, doc_labels.select("doc_id")).mapInArrow(
        _compute_dedup_keys, "doc_id long, text_hash long, family long"
    )
    with small_arrow_batches(docs.sparkSession):
        canonical_docs = _select_canonical_docs(
            _join_labels(keys, doc_labels, ["doc_id"])
        )
    totals = (
        canonical_docs.withColumn("texts", F.lit(1))
        .agg(*_label_count_aggregates())
        .first()
    )
    if not (totals.toxic and totals.clean):
        return seed_lexicon

    labelled = _deduplicate_labelled(_join_labels(texts, canonical_docs, _TEXT_KEY))
    with small_arrow_batches(docs.sparkSession):
        discriminative_terms = _select_discriminative_terms(
            labelled, totals, min_support, min_lift, max_terms
        )
    candidates = replace(
        seed_lexicon,
        weights=dict.fromkeys(discriminative_terms, 0.0) | dict(seed_lexicon.weights),
    )

    sample_hash = F.xxhash64("doc_id")
    sample = _deduplicate_labelled(
        texts.join(
            F.broadcast(
                canonical_docs.orderBy(sample_hash, "text_hash").limit(sample_rows)
            ),
            _TEXT_KEY,
        )
    )
    schema = "doc_id long, toxic boolean, terms array<int>, rates array<float>"
    examples = sample.mapInArrow(partial(_extract_features, lexicon=candidates), schema)
    is_sampled = (
        F.pmod(sample_hash, F.greatest(F.size("terms"), F.lit(1))) < terms_per_row
    )
    with small_arrow_batches(docs.sparkSession):
        examples = (
            examples.filter(is_sampled)
            .orderBy(sample_hash, "terms", "rates")
            .limit(sample_rows)
            .toArrow()
        )
    return (
        _fit_lexicon(candidates, examples)
        if len(examples["toxic"].unique()) == 2
        else seed_lexicon
    )


def _score_column(lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.score(text.as_py()) for text in texts], pa.float64()
            )

    return toxicity(text_bytes())


def _join_labels(
    texts: DataFrame, labels: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join texts to their labels. If the labels are too large to broadcast, a Bloom filter reduces the shuffle."""
    if fits_broadcast(labels):
        return texts.join(F.broadcast(labels), join_keys)
    return prefilter_by_keys(texts, labels.select(join_keys)).join(
        labels.hint("merge"), join_keys
    )


def _compute_dedup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's key and cluster id: its MinHash, which most near-duplicates share, or its hash if too short."""
    for chunk in text_chunks(batches):
        words = Words(chunk["text"], LOWER_ALPHANUMERIC)
        shingles = shingle_hashes(word_hashes(words), _SHINGLE_WORDS)[
            words.window_starts(_SHINGLE_WORDS)
        ]
        counts = words.counts - _SHINGLE_WORDS + 1
        cluster_ids = chunk["text_hash"].to_numpy().copy()
        cluster_ids[counts > 0] = np.minimum.reduceat(
            shingles, counts_to_offsets(counts[counts > 0])[:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "family": cluster_ids,
            }
        )


def _select_canonical_docs(keys: DataFrame) -> DataFrame:
    """Return the smallest id per text and label, whether that row is ``repeated``, and its ``share`` of its cluster.

    Shares are integers scaled by ``_CLUSTER_WEIGHT_SCALE``, so that their sums do not depend on partitioning.
    """
    deduplicated = checkpoint_reliably(
        keys.groupBy(*_TEXT_KEY, "family", "toxic")
        .count()
        .groupBy("text_hash", "family", "toxic")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.min_by("count", "doc_id") > 1).alias("repeated"),
        )
    )
    cluster_sizes = broadcast_if_small(
        deduplicated.groupBy("family", "toxic").count().filter(F.col("count") > 1)
    )
    share = F.ceil(_CLUSTER_WEIGHT_SCALE / F.coalesce("count", F.lit(1))).alias("share")
    with_sizes = deduplicated.join(cluster_sizes, ["family", "toxic"], "left")
    return checkpoint_reliably(
        with_sizes.select(*_TEXT_KEY, "toxic", "repeated", share)
    )


def _deduplicate_labelled(labelled: DataFrame) -> DataFrame:
    """Deduplicate by id and text hash, shuffling only the rows flagged as ``repeated``."""
    is_duplicate = F.col("repeated")
    return labelled.filter(~is_duplicate).unionByName(
        labelled.filter(is_duplicate).dropDuplicates(_TEXT_KEY)
    )


def _label_count_aggregates() -> list[Column]:
    """Build aggregates that count ``texts`` and near-duplicate clusters for the toxic and clean labels."""
    return [
        F.sum(F.when(F.col("toxic") == is_toxic, amount).otherwise(0)).alias(
            f"{label}{suffix}"
        )
        for label, is_toxic in (("toxic", True), ("clean", False))
        for suffix, amount in (
            ("", F.col("texts")),
            ("_families", F.col("texts") * F.col("share")),
        )
    ]


def _select_discriminative_terms(
    labelled: DataFrame, totals: Row, min_support: int, min_lift: float, max_terms: int
) -> list[str]:
    """Return the words and stems most overrepresented in toxic texts. ``totals`` holds the counts over all texts."""

    def compute_lift(toxic_col: str, clean_col: str, smoothing: int) -> Column:
        return (
            F.col(toxic_col)
            / (F.col(clean_col) + smoothing)
            * (totals[clean_col] / totals[toxic_col])
        )

    word, wildcard = F.col("word"), F.lit("*")
    stems = [
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), wildcard))
        for length in _STEM_LENGTHS
    ]
    counts = (
        labelled.mapInArrow(
            _count_words, "word string, texts int, toxic boolean, share long"
        )
        .groupBy(word)
        .agg(*_label_count_aggregates())
        .withColumn(
            "term",
            F.explode(
                F.array(F.when(F.length(word) <= _MAX_TERM_LENGTH, word), *stems)
            ),
        )
        .dropna(subset="term")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in totals.asDict()))
        .filter(F.col("toxic") >= min_support)
    )
    lift = F.greatest(
        compute_lift("toxic", "clean", 1),
        compute_lift("toxic_families", "clean_families", _CLUSTER_WEIGHT_SCALE),
    )
    top_terms = (
        counts.filter(lift >= min_lift)
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per chunk, label and share."""
    for chunk in text_chunks(batches, 1 << 24):
        counts = defaultdict(Counter)
        for text, toxic, share in zip(chunk["text"], chunk["toxic"], chunk["share"]):
            counts[toxic, share].update(
                set(normalize_words(text.as_py().decode(errors="replace")))
            )
        for (toxic, share), freqs in counts.items():
            columns = {
                "word": pa.array(list(freqs), pa.string()),
                "texts": pa.array(list(freqs.values()), pa.int32()),
            }
            yield pa.record_batch(
                columns
                | {
                    "toxic": pa.repeat(toxic, len(freqs)),
                    "share": pa.repeat(share, len(freqs)),
                }
            )


def _extract_features(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    matcher = Matcher(lexicon)
    for chunk in text_chunks(batches):
        features = [matcher.rates(text) for text in chunk["text"].to_pylist()]
        terms = pa.array(
            [list(term_rates) for term_rates in features], pa.list_(pa.int32())
        )
        rates = pa.array(
            [list(term_rates.values()) for term_rates in features],
            pa.list_(pa.float32()),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "toxic": chunk["toxic"],
                "terms": terms,
                "rates": rates,
            }
        )


def _fit_lexicon(prior: Lexicon, examples: pa.Table) -> Lexicon:
    """Fit term weights by logistic regression, regularised towards the ``prior`` weights.

    Weights are non-negative and the bias is capped at its prior value, so only matches can make a text toxic.
    """
    labels = examples["toxic"].to_numpy()
    rows = np.repeat(
        np.arange(len(labels)), pc.list_value_length(examples["terms"]).to_numpy()
    )
    terms = pc.list_flatten(examples["terms"]).to_numpy().astype(np.intp)
    rates = pc.list_flatten(examples["rates"]).to_numpy()
    prior_weights = np.array(list(prior.weights.values()), float)
    weights = prior_weights.copy()
    bias = np.array([prior.bias], float)
    optimiser = Adam([weights, bias], rate=0.3, steps=_FITTING_STEPS)
    for _ in range(_FITTING_STEPS):
        errors = (
            _sigmoid(bias + np.bincount(rows, weights[terms] * rates, len(labels)))
            - labels
        )
        gradients = np.bincount(terms, errors[rows] * rates, len(weights))
        penalty = _PRIOR_REGULARIZATION * (
            weights - prior_weights
        ) + _WEIGHT_PENALTY * (weights >= prior_weights)
        optimiser.step([gradients + penalty, errors.sum() + bias - prior.bias])
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, prior.bias, out=bias)
    fitted_weights = {
        term: weight
        for term, weight in zip(prior.weights, weights.round(2).tolist())
        if weight > 0
    }
    return replace(prior, weights=fitted_weights, bias=round(bias.item(), 2))


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
