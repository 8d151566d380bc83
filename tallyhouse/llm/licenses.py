"""Detect licenses that documents mention or quote, using only native Spark expressions.

Labels come from two kinds of match. A *phrase* matches when its words appear consecutively. A *notice* matches when
one text block contains most of its words in any order, which tolerates rewrapping, comment markers and small edits.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tallyhouse.llm.containment import containment_join, extract_template_tokens
from tallyhouse.llm.rows import column, document_key
from tallyhouse.llm.text import lower_ascii, text_or_empty, index_range, extract_words
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import literal_array, evaluate_once
from tallyhouse.operators.staging import stage

THRESHOLD = 0.8
# In lowercased text, a word is a sequence of letters, digits and non-ASCII characters.
WORD = r"[a-z0-9\P{ASCII}]+"
# A block ends at a line break that follows the end of a sentence, or that precedes a line without words.
BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[\p{ASCII}&&[^a-z0-9\n]]*+\n))"

# Maps each phrase that names a license to its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class LicenseNotice:
    """A license notice template. All words in ``marks`` are required, since related licenses differ in only a few."""

    label: str
    text: str
    marks: str = ""


# Standard notices and opening sentences of common licenses.
_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation"
)
_CREATIVE_COMMONS_GRANT = (
    "This work is licensed under a Creative Commons Attribution {} License"
)
NOTICES = (
    LicenseNotice("gpl", _GNU_GRANT.format("General"), "GNU General"),
    LicenseNotice(
        "gpl",
        "This work is licensed under the GNU General Public License",
        "GNU General",
    ),
    LicenseNotice("lgpl", _GNU_GRANT.format("Lesser General"), "Lesser"),
    LicenseNotice("agpl", _GNU_GRANT.format("Affero General"), "Affero"),
    LicenseNotice("apache", "Licensed under the Apache License, Version 2.0", "Apache"),
    LicenseNotice("mit", "Released under the MIT License", "MIT"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "fee",
    ),
    LicenseNotice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "Mozilla",
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    LicenseNotice("cc0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    LicenseNotice("cc-by", _CREATIVE_COMMONS_GRANT.format(""), "Commons Attribution"),
    LicenseNotice("cc-by", "Licensed under CC BY", "CC BY"),
    LicenseNotice(
        "cc-by-nc", _CREATIVE_COMMONS_GRANT.format("NonCommercial"), "NonCommercial"
    ),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC", "CC NC"),
    LicenseNotice(
        "cc-by-nd", _CREATIVE_COMMONS_GRANT.format("NoDerivatives"), "NoDerivatives"
    ),
    LicenseNotice("cc-by-nd", "Licensed under CC BY-ND", "CC ND"),
    LicenseNotice(
        "cc-by-sa", _CREATIVE_COMMONS_GRANT.format("ShareAlike"), "ShareAlike"
    ),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA", "CC SA"),
    LicenseNotice("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    threshold: float = THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``n_words`` along with its phrase and notice matches.

    - ``n_base`` counts phrase matches, ``first_word`` and ``last_word`` are their first and last start positions,
      and ``base_labels`` holds their labels.
    - ``labels`` adds the labels of all notices whose containment in some block is at least ``threshold``.
    - ``score`` is the highest such containment (0 if none), and ``notices`` lists the matches with their block index.

    Label arrays are sorted and deduplicated, and tied notices are all included. Null or empty text has no words and
    no labels, and long texts are not truncated. Duplicate rows are preserved. Other columns are ignored, and empty
    input produces empty output.
    """
    templates = [set(_tokenize(notice.text)) for notice in notices]
    blocks = split(lower_ascii(text_or_empty(col("text"))), BLOCK_END)
    tokenized_blocks = transform(blocks, lambda block: extract_words(block, WORD))
    scanned = stage(
        docs.select(
            document_key(id_col, text_col).alias("doc"), column(text_col).alias("text")
        )
        .select("doc", evaluate_once(tokenized_blocks.alias("blocks")))
        .select("*", evaluate_once(flatten("blocks").alias("words")))
        .select(
            "doc",
            size("words").cast("long").alias("n_words"),
            _find_phrase_matches(col("words"), phrases).alias("places"),
            transform(
                "blocks", lambda words: extract_template_tokens(words, templates)
            ).alias("blocks"),
        )
    )

    indexed_blocks = scanned.select(
        "doc", posexplode("blocks").alias("number", "tokens")
    )
    matches = containment_join(
        indexed_blocks.withColumn("block", struct("doc", "number")),
        templates,
        threshold,
    )
    notice_metadata = [
        {"label": notice.label, "marks": _tokenize(notice.marks)} for notice in notices
    ]
    notice = literal_array(
        notice_metadata, "struct<label string, marks array<string>>"
    )[col("template")]
    match_details = struct(
        col("block.number").alias("block"),
        notice["label"].alias("label"),
        "containment",
    )
    notices_by_doc = (
        matches.filter(size(array_except(notice["marks"], "tokens")) == 0)
        .groupBy("block.doc")
        .agg(sort_array(collect_set(match_details)).alias("notices"))
    )

    labelled = lookup_join(scanned, notices_by_doc, ["doc"]).withColumn(
        "notices", coalesce("notices", array())
    )
    return labelled.select(
        col("doc.id").alias(id_col),
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        sort_array(array_distinct("places.label")).alias("base_labels"),
        sort_array(array_union("places.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
        "notices",
    )


def _tokenize(text: str) -> list[str]:
    """Split a phrase or notice into lowercase words, using the same rules as for documents."""
    return [
        word.decode()
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    ]


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the ``start`` and ``label`` of every match, checking only positions that hold a phrase's first word."""
    phrase_records = [
        {"words": _tokenize(phrase), "label": label}
        for phrase, label in phrases.items()
        if _tokenize(phrase)
    ]
    phrase_array = literal_array(
        phrase_records, "struct<words array<string>, label string>"
    )
    first_words = sorted({phrase["words"][0] for phrase in phrase_records})

    def find_matches_at(start: Column) -> Column:
        matches = F.filter(
            phrase_array,
            lambda phrase: F.slice(words, start + 1, size(phrase["words"]))
            == phrase["words"],
        )
        return transform(
            matches,
            lambda phrase: struct(start.alias("start"), phrase["label"].alias("label")),
        )

    candidate_starts = F.filter(
        index_range(size(words)), lambda start: words[start].isin(first_words)
    )
    return flatten(transform(candidate_starts, find_matches_at))
