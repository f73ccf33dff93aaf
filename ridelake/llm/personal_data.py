"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Patterns with number checks find well-formed values.  A character tagger
(``char_tagger``), trained on windows of text labelled with such values and on
looser spellings of them, adds values the patterns miss, for example a phone
number without its country code or one that runs into the next number.  It
reads every stretch of text near a digit or an @, without which none of the
kinds occurs.  Windows overlap, each character takes its scores from the window
it stands in the middle of, and one best path is found over the whole stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.char_tagger import CharTagger, encode
from ridelake.llm.texts import documents

KINDS = ("email", "ip", "card", "phone")
CORE, MARGIN = 32, 16  # characters that a window decides, and that it sees on either side
TRAINING_WINDOWS = 2_000  # with and without personal data, each
TRIGGERS = [*encode("0123456789@")]
WINDOWS_AT_ONCE = 4_096

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def right_numbers(kind: str, value: str) -> bool:
    """The number check of a kind: parts of an IP, digits of a card or phone."""
    if kind == "ip":
        return all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in value.split("."))
    digits = re.sub("[^0-9]", "", value)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def emails(text: str) -> Iterator[Span]:
    """E-mail addresses, each found from its @ so that long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at)
        if found and start < at:
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def well_formed(text: str) -> list[Span]:
    """Values that match a pattern and pass its number check, by kind, then place."""
    if not TRIGGER.search(text):
        return []
    found = list(emails(text))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if right_numbers(kind, m[0])]
    return found


def stretches(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over all text near a digit or @, and the place of each window's core among all cores."""
    places = np.flatnonzero(np.isin(classes, TRIGGERS))
    cores = np.unique(np.concatenate([(places - MARGIN) // CORE, places // CORE, (places + MARGIN) // CORE]))
    cores = cores[(cores >= 0) & (cores * CORE < len(classes))]
    padded = np.concatenate([np.zeros(MARGIN, np.int64), classes, np.zeros(CORE + MARGIN, np.int64)])
    return padded[cores[:, None] * CORE + np.arange(CORE + 2 * MARGIN)], cores


def tag_texts(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Spans that the tagger sees in each text."""
    windows, owners, cores = [], [], []
    for i, text in enumerate(texts):
        if TRIGGER.search(text):
            seen, at = stretches(encode(text))
            windows.append(seen)
            cores.append(at)
            owners.append(np.full(len(at), i))
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    every, owner, core = np.concatenate(windows), np.concatenate(owners), np.concatenate(cores)
    scores = np.concatenate(
        [tagger.scores(every[i : i + WINDOWS_AT_ONCE])[:, MARGIN:-MARGIN] for i in range(0, len(every), WINDOWS_AT_ONCE)]
    )
    firsts = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(core) != 1)])
    lengths = np.diff(np.r_[firsts, len(core)])
    for length in np.unique(lengths):
        group = firsts[lengths == length]
        paths = tagger.best_path(scores[group[:, None] + np.arange(length)].reshape(len(group), length * CORE, -1))
        for first, path in zip(group[paths.any(axis=1)], paths[paths.any(axis=1)], strict=True):
            edges = np.flatnonzero(np.diff(np.r_[0, path, 0]))
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if path[start]:
                    offset = int(core[first]) * CORE
                    found[owner[first]].append((KINDS[path[start] - 1], offset + int(start), offset + int(end)))
    return found


def plausible(text: str, span: Span) -> Span | None:
    """A tagged span trimmed to its value, if that could be one of its kind."""
    kind, start, end = span
    value = text[start:end]
    shape = {
        "email": r"[\w.%+-]+ ?@ ?[\w-]+(?:\.[\w-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[ .-]?[0-9])+", "phone": r"[+(]?[0-9][ ().0-9-]*[0-9]",
    }[kind]
    found = re.search(shape, value)
    if not found or kind != "email" and not right_numbers(kind, found[0]):
        return None
    start, end = start + found.start(), start + found.end()
    cut = re.search(r"[\w@]$", text[max(0, start - 1) : start]) or re.match(r"[\w@]", text[end : end + 1])
    return None if cut else (kind, start, end)


def find_spans(texts: list[str], tagger: CharTagger | None) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, well formed) of each text's personal data, by kind, then place."""
    tagged = tag_texts(texts, tagger) if tagger else [[] for _ in texts]
    result = []
    for text, more in zip(texts, tagged, strict=True):
        spans = [(*s, True) for s in well_formed(text)]
        taken = sorted((s[1], s[2]) for s in spans)
        for span in more:
            value = plausible(text, span)
            if value and not any(start < value[2] and value[1] < end for start, end in taken):
                spans.append((*value, False))
        result.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return result


def labelled_windows(docs: DataFrame, text_col: str = "text", most: int = TRAINING_WINDOWS) -> list[tuple[str, str]]:
    """Different windows of text and their tags, one digit a character, picked by hash.

    At most ``most`` windows with personal data and as many without; windows
    that hold a number which only fails its check say nothing and are left out.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = CORE + 2 * MARGIN
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if text is None or not TRIGGER.search(text):
                    continue
                tags = np.zeros(len(text), np.int64)
                for kind, start, end in well_formed(text):
                    tags[start:end] = KINDS.index(kind) + 1
                for pattern in (CARD, PHONE):
                    for m in pattern.finditer(text):
                        if m.end() - m.start() > 8 and not tags[m.start() : m.end()].any():
                            tags[m.start() : m.end()] = 9
                for core in stretches(encode(text))[1]:
                    start = max(0, int(core) * CORE - MARGIN)
                    part = "".join(map(str, tags[start : start + size]))
                    if "9" not in part:
                        rows.append((text[start : start + size], part))
            yield pd.DataFrame(rows, columns=["chars", "tags"], dtype=object)

    cuts = docs.select(F.col(text_col).alias("text")).mapInPandas(cut, "chars string, tags string")
    group = F.col("tags").rlike("[1-4]")
    ranked = cuts.groupBy("chars").agg(F.min("tags").alias("tags")).withColumn("hash", F.xxhash64("chars"))
    return [
        (row["chars"], row["tags"])
        for part in (ranked.where(group), ranked.where(~group))
        for row in part.orderBy("hash", "chars").limit(most).collect()
    ]


def loosen(chars: str, tags: str, way: int) -> tuple[str, str]:
    """A looser spelling of a window's personal data: no country code, spaces round the @, or dots in a card."""
    if way == 0 and (m := re.search(r"\+[0-9]+ ?(?=[0-9(])", chars)) and tags[m.start()] == "4":
        return chars[: m.start()] + chars[m.end() :], tags[: m.start()] + tags[m.end() :]
    if way == 1 and (at := chars.find("@")) > 0 and tags[at] == "1":
        return chars[:at] + " @ " + chars[at + 1 :], tags[:at] + "111" + tags[at + 1 :]
    return chars, tags


def train(windows: list[tuple[str, str]]) -> CharTagger | None:
    """A tagger fitted on labelled windows and looser spellings of them; None without any personal data."""
    if not any(tags.strip("0") for _, tags in windows):
        return None
    size = CORE + 2 * MARGIN
    rows = windows + [loose for w in windows for way in (0, 1) if (loose := loosen(*w, way)) != w]
    chars, tags = np.zeros((len(rows), size), np.int64), np.zeros((len(rows), size), np.int64)
    for i, (text, marks) in enumerate(rows):
        length = min(size, len(text))
        chars[i, :length] = encode(text)[:length]
        tags[i, :length] = [int(t) for t in marks[:length]]
    return CharTagger.new(len(KINDS) + 1).fit(chars, tags)


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with personal_data: kind, start, end (code points, end exclusive) and well_formed of each value.

    A null or empty text has none.  Values stand by kind, in the order of
    ``KINDS``, then by place.  Without a tagger only the patterns are used.
    """

    @F.pandas_udf("array<struct<kind string, start int, end int, well_formed boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "well_formed")
        found = find_spans([t or "" for t in texts], tagger)
        return pd.Series([[dict(zip(names, s, strict=True)) for s in spans] for spans in found], dtype=object)

    return docs.withColumn("personal_data", find(F.col(text_col)))


def redact(docs: DataFrame, tagger: CharTagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with each value of personal data in the text replaced by its kind, as in <EMAIL>."""

    @F.pandas_udf("string")
    def blank(texts: pd.Series) -> pd.Series:
        result = []
        for text, spans in zip(texts, find_spans([t or "" for t in texts], tagger), strict=True):
            parts, at = [], 0
            for kind, start, end, _ in sorted(spans, key=lambda s: s[1:3]):
                if end > at:
                    parts += [text[at : max(start, at)], f"<{kind.upper()}>"]
                    at = end
            result.append(text if text is None else "".join([*parts, text[at:]]))
        return pd.Series(result, dtype=object)

    return docs.withColumn(text_col, blank(F.col(text_col)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the well-formed values, and all places."""
    docs = documents(spark, folder)
    found = find_personal_data(docs.select("doc_id", "text"), train(labelled_windows(docs)))
    formed = F.filter("personal_data", lambda s: s["well_formed"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(formed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(formed), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans")
    )
