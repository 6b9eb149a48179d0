"""Finding license notices in texts, also when they are misspelt or slightly changed.

A notice with at most ``k`` edits still holds one of ``k + 1`` equal pieces of
itself unchanged.  These pieces are searched exactly; only around them does the
slower search with bounded errors check how many edits there are.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.rows import add_columns, utf8


@dataclass(frozen=True)
class Notice:
    """A phrase that speaks for a license, and the edits (changed, missing or added characters) it may have."""

    label: str
    phrase: str
    edits: int = 0


#: Phrases that are always searched, without edits.
BASE_NOTICES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)

#: Longer wordings of common licenses, which may hold a few edits.
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl", "licensed under the gnu general public license version 3", 5),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("cc", "licensed under cc by", 1),
    Notice("cc", "creative commons attribution", 2),
)

#: A-Z in lower case; all other ASCII characters but letters and digits as spaces.
PLAIN = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256))


class NoticeFinder:
    """Locates notices in one text after another."""

    def __init__(self, notices: tuple[Notice, ...]) -> None:
        self.notices = []
        for notice in notices:
            phrase = notice.phrase.encode()
            cuts = [round(i * len(phrase) / (notice.edits + 1)) for i in range(notice.edits + 2)]
            seeds = [(phrase[a:b], a) for a, b in zip(cuts, cuts[1:])]
            exact = regex.compile(b"(?<= )" + regex.escape(phrase) + b"(?= )")
            near = b"(?<= )(?:" + regex.escape(phrase) + b"){e<=%d}(?= )" % notice.edits
            self.notices.append((notice, len(phrase), seeds, exact, regex.compile(near), regex.compile(b"(?b)" + near)))

    def regions(self, text: bytes, size: int, edits: int, seeds: list[tuple[bytes, int]]) -> list[list[int]]:
        """Stretches of text around unchanged pieces, wide enough for the notice; overlapping ones joined."""
        found = []
        for seed, offset in seeds:
            at = text.find(seed)
            while at >= 0:
                found.append((max(0, at - offset - edits - 1), at - offset + size + edits + 1))
                at = text.find(seed, at + 1)
        joined: list[list[int]] = []
        for start, end in sorted(found):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(end, joined[-1][1])
            else:
                joined.append([start, end])
        return joined

    def changed(
        self, near: regex.Pattern, best: regex.Pattern, reach: int, text: bytes, start: int, end: int
    ) -> Iterator[regex.Match]:
        """Notices with edits in a stretch of text, one after another.

        The first place where one is possible may hold it with more edits than
        needed, so the best match within ``reach`` from there is taken.  Each
        search goes on behind the last match, which keeps the time in proportion
        to the text however many notices it holds.
        """
        while first := near.search(text, start, end):
            match = best.search(text, first.start(), min(end, first.start() + reach)) or first
            yield match
            start = match.end()

    def find(self, text: bytes | None) -> tuple[int, list[dict]]:
        """Number of words, and for each notice found its label, phrase, edits, first word and number of words."""
        words = (text or b"").translate(PLAIN).split()
        plain = b" " + b" ".join(words) + b" "
        hits = []
        for notice, size, seeds, exact, near, best in self.notices:
            word, counted = 0, 1
            for start, end in self.regions(plain, size, notice.edits, seeds):
                spans = [(*match.span(), 0) for match in exact.finditer(plain, start, end + 1, overlapped=True)]
                if notice.edits:
                    # Unchanged notices are equally long, so that the first one that ends behind ``a`` decides.
                    taken = [span[0] for span in spans]
                    for match in self.changed(near, best, size + 2 * notice.edits + 2, plain, start, end + 1):
                        a, b = match.span()
                        behind = bisect_right(taken, a - size)
                        if behind == len(taken) or taken[behind] >= b:
                            spans.append((a, b, sum(match.fuzzy_counts)))
                for a, b, edits in sorted(spans):
                    word += plain.count(b" ", counted, a)
                    counted = a
                    hits.append(
                        {
                            "label": notice.label,
                            "phrase": notice.phrase,
                            "edits": edits,
                            "first_word": word,
                            "n_words": plain.count(b" ", a, b) + 1,
                        }
                    )
        return len(words), hits


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``notices``, the license notices in the whole text of every row.

    Words are runs of letters, digits and non-ASCII characters, counted from
    0, with A-Z in lower case.  Each notice has its ``label``, ``phrase``,
    ``edits``, ``first_word`` and ``n_words``.  Unchanged phrases are all
    listed, overlapping ones too.  Null and empty texts have none.
    """
    ddl = (
        "n_words long, "
        "notices array<struct<label: string, phrase: string, edits: int, first_word: long, n_words: long>>"
    )
    return add_columns(docs, utf8("text"), ddl, lambda: NoticeFinder(notices).find)


def joined_labels(notices: Column) -> Column:
    """Distinct labels in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")


def license_summary(found: DataFrame) -> DataFrame:
    """One line per row of ``find_notices``: places of the base phrases, labels and the best score.

    The score is 1 for an unchanged phrase and falls with the share of its
    characters that were edited; without a notice it is 0.
    """
    base = F.filter("notices", lambda n: n["phrase"].isin([notice.phrase for notice in BASE_NOTICES]))
    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda n: n["first_word"])).alias("last_word"),
        joined_labels(base).alias("base_labels"),
        joined_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
        "notices",
    )
