"""License notice detection via a positional index of each template's rarest words. Uses only Spark built-ins."""

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.llm.frames import doc_key
from squarebook.operators.lookup import prefilter_by_keys
from squarebook.tuning import checkpoint_reliably

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]+"


@dataclass(frozen=True)
class Template:
    """A license notice template. Key phrases in square brackets are required; other words may be substituted."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the template into (word, is_key) pairs, where ``is_key`` marks words in a key phrase."""
        parts = re.split(r"[\[\]]", self.wording.encode().lower().decode())
        words = [
            (word, i % 2 == 1)
            for i, part in enumerate(parts)
            for word in re.findall(_WORD, part)
        ]
        if not any(is_key for _, is_key in words):
            raise ValueError(f"a template for {self.label} has no key phrase")
        return words


# Phrases that identify a license family regardless of context.
BASE_PHRASES = (
    Template("cc-by", "[CC BY]"),
    Template("gpl", "[General Public License]"),
    Template("reserved", "[All rights reserved]"),
)

# Standard notices and opening text of common licenses.
NOTICES = (
    Template("agpl", "under the GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification",
    ),
    Template("cc-by", "licensed under a [Creative Commons Attribution]"),
    Template("cc-by-nc", "Licensed under [CC BY-NC]"),
    Template("cc-by-nd", "Licensed under [CC BY-ND]"),
    Template("cc-by-sa", "Licensed under [CC BY-SA]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2.0", "under the [GNU General Public License, version 2]"),
    Template("gpl-3.0", "under the [GNU General Public License, version 3]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for [any purpose]",
    ),
    Template("lgpl", "under the GNU [Lesser General Public License]"),
    Template("mit", "under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl", "terms of the [Mozilla Public License]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    n_probes: int = 3,
) -> DataFrame:
    """Detect license notices, returning (doc_id, n_words, notices) for each row of ``docs``.

    A notice (start, template, label, score) matches all of a template's key phrases at their relative offsets.
    ``start`` is the position of its first keyword, ``template`` is the index into ``templates``, and ``score`` is the
    IDF-weighted fraction of template words that match. Notices may overlap and are sorted by start.

    Only each template's ``n_probes`` rarest keywords are looked up. This does not reduce recall, since all keywords are
    required. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text is
    treated as empty. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    if not templates:
        raise ValueError("there is no template to look for")
    texts = docs.select(doc_key(), "text")
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    doc_terms = checkpoint_reliably(
        _with_words(texts).select(
            "doc_key",
            F.size("words").cast("long").alias("n_words"),
            F.array_intersect("words", F.lit(vocabulary)).alias("licence_words"),
        )
    )
    idf = _compute_idf(doc_terms, vocabulary)
    postings = [
        posting
        for i, template in enumerate(templates)
        for posting in _postings(i, template, idf, n_probes)
    ]
    rarest_words = F.lit(
        sorted({posting["word"] for posting in postings if posting["rank"] == 0})
    )

    candidate_keys = doc_terms.filter(
        F.arrays_overlap("licence_words", rarest_words)
    ).select("doc_key")
    candidate_docs = _with_words(prefilter_by_keys(texts, candidate_keys)).filter(
        F.arrays_overlap("words", rarest_words)
    )
    notices = _verify_candidates(
        _find_candidates(candidate_docs, postings),
        _build_template_table(docs.sparkSession, templates, idf),
    )
    return doc_terms.join(notices, "doc_key", "left").select(
        "doc_key.doc_id", "n_words", F.coalesce("notices", F.array()).alias("notices")
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """Tokenize each text into ``words``. The explode prevents Spark from duplicating the split in downstream filters."""
    lowered = F.translate(
        F.coalesce(F.col("text").cast("string"), F.lit("")),
        ascii_uppercase,
        ascii_lowercase,
    )
    words = F.array_remove(F.split(lowered, _GAP), "")
    return texts.select("doc_key", F.explode_outer(F.array(words)).alias("words"))


def _compute_idf(doc_terms: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over the whole corpus."""
    doc_freqs = dict(
        doc_terms.select(F.explode("licence_words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = doc_terms.count()
    return {
        word: 1 + math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _postings(
    template_id: int, template: Template, idf: Mapping[str, float], n_probes: int
) -> list[dict]:
    """Build positional postings for the template's ``n_probes`` rarest keywords."""
    words = template.words()
    rarest = sorted(
        (-idf[word], offset, word)
        for offset, (word, is_key) in enumerate(words)
        if is_key
    )[:n_probes]
    metadata = {"template": template_id, "length": len(words), "probes": len(rarest)}
    return [
        metadata | {"word": word, "offset": offset, "rank": rank}
        for rank, (_, offset, word) in enumerate(rarest)
    ]


def _find_candidates(docs: DataFrame, postings: list[dict]) -> DataFrame:
    """Find start positions where all of a template's probe words align, and extract the ``passage`` at each."""
    schema = "template int, length int, probes int, word string, offset int, rank int"
    origin = F.col("position") - F.col("offset")
    left_padding = F.greatest(-origin, F.lit(0))
    passage_words = F.slice(
        "words", origin + left_padding + 1, F.col("length") - left_padding
    )
    passage = F.when(
        F.col("rank") == 0,
        F.concat(F.array_repeat(F.lit(""), left_padding), passage_words),
    )
    return (
        docs.select(
            "doc_key", "words", F.posexplode_outer("words").alias("position", "word")
        )
        .join(_create_lookup_table(docs.sparkSession, postings, schema), "word")
        .select(
            "doc_key",
            "template",
            "probes",
            "offset",
            origin.alias("origin"),
            passage.alias("passage"),
        )
        .groupBy("doc_key", "template", "probes", "origin")
        .agg(
            F.size(F.collect_set("offset")).alias("agreeing"),
            F.max("passage").alias("passage"),
        )
        .filter(F.col("agreeing") == F.col("probes"))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], idf: Mapping[str, float]
) -> DataFrame:
    rows = [
        {
            "template": template_id,
            "label": template.label,
            "first_key": [is_key for _, is_key in template.words()].index(True),
            "wording": [
                {"word": word, "is_key": is_key, "idf": idf[word]}
                for word, is_key in template.words()
            ],
        }
        for template_id, template in enumerate(templates)
    ]
    wording_type = "array<struct<word string, is_key boolean, idf double>>"
    return _create_lookup_table(
        spark,
        rows,
        f"template int, label string, first_key int, wording {wording_type}",
    )


def _verify_candidates(candidates: DataFrame, template_table: DataFrame) -> DataFrame:
    """Keep candidates that match all key phrases, and collect them as scored notices per document."""

    def sum_idf(words: Column) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda acc, word: acc + word.idf)

    mismatches = F.filter(
        "wording",
        lambda expected, offset: ~expected.word.eqNullSafe(F.get("passage", offset)),
    )
    start = (F.col("origin") + F.col("first_key")).cast("long")
    score = 1 - sum_idf(mismatches) / sum_idf(F.col("wording"))
    notice = F.struct(start.alias("start"), "template", "label", score.alias("score"))
    return (
        candidates.join(template_table, "template")
        .filter(~F.exists(mismatches, lambda word: word.is_key))
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )


def _create_lookup_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a broadcast lookup table. Its size depends only on the templates, not on the corpus."""
    literal = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(literal)))
