"""Naive row-by-row reference implementations of the operators, used to verify Spark results."""

import csv
import io
import math
import re
import unicodedata
from collections import Counter
from itertools import groupby

import numpy as np

CLASSES = ("negative", "neutral", "positive")

# Patterns for email addresses, URLs, words hyphenated across lines and standalone numbers.
EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b")
LINK = re.compile(r"\b(https?://|www\.)\S+\b")
BROKEN_WORD = re.compile(r"(?<=\w)-\s*\n\s*(?=\w)")
NUMBER = re.compile(r"\b\d[\d.,]*\b")


def normalize(text):
    lowered = unicodedata.normalize("NFC", text).lower()
    return BROKEN_WORD.sub(" ", "\n".join(re.split("\r\n?", lowered)))


def strip_contacts(text):
    return LINK.sub(" ", EMAIL.sub(" ", text))


def runs(text, key=None):
    return ["".join(run) for _, run in groupby(text, key)]


def squeeze_noise(text):
    text = "".join(run[0] if run[0] in "!?." else run for run in runs(text))
    pieces = runs(text, "-~_*".__contains__)
    text = "".join(" " if run[0] in "-~_*" and len(run) > 1 else run for run in pieces)
    return "".join(
        run[0] if len(run) > 2 and run[0] != "\n" else run for run in runs(text)
    )


def is_word_char(character):
    return character.isalnum() or character == "_"


def is_word_boundary(text, position):
    before = text[max(position - 1, 0) : position]
    after = text[position : position + 1]
    return is_word_char(before) != is_word_char(after)


def expand_slang(text, rules):
    for key, expansion in rules:
        output, cursor, start = "", 0, text.find(key)
        while start >= 0:
            if is_word_boundary(text, start) and is_word_boundary(
                text, start + len(key)
            ):
                output = output + text[cursor:start] + expansion
                cursor = start + len(key)
            start = text.find(key, max(cursor, start + 1))
        text = output + text[cursor:]
    return text


def strip_numbers_and_symbols(text):
    chars = (
        c if is_word_char(c) or "À" <= c <= "ỹ" else " " for c in NUMBER.sub(" ", text)
    )
    return " ".join("".join(chars).split())


def clean(text, rules):
    denoised = squeeze_noise(strip_contacts(normalize(text)))
    return strip_numbers_and_symbols(expand_slang(denoised, rules))


def segment(text, compounds):
    syllables, words, i = text.split(), [], 0
    while i < len(syllables):
        match_lengths = (
            n for n in (4, 3, 2) if " ".join(syllables[i : i + n]).lower() in compounds
        )
        length = next(match_lengths, 1)
        words.append("_".join(syllables[i : i + length]))
        i += length
    return " ".join(words)


def segment_with_tagger(text, features, transitions):
    """Segment by Viterbi decoding; ``features`` maps (context, offset) to B and I tag weights."""
    syllables = text.split(" ")
    lowered = text.lower().split(" ")
    paths = [(0, "B")]
    for i in range(1, len(syllables)):
        spans = [
            (i + offset, offset, size) for offset in range(-2, 3) for size in (1, 2, 3)
        ]
        keys = [
            (" ".join(lowered[s : s + n]), o)
            for s, o, n in spans
            if 0 <= s <= len(lowered) - n
        ]
        paths = [
            min(
                (cost - transitions[tags[0] + tag] - emission, tag + tags)
                for emission in [
                    sum(features[key][tag == "I"] for key in keys if key in features)
                ]
                for cost, tags in paths
            )
            for tag in "BI"
        ]
    return "".join(
        " _"[tag == "I"] + s for tag, s in zip(reversed(min(paths)[1]), syllables)
    )[1:]


def drop_stopwords(text, stopwords):
    return " ".join(
        t for t in text.split(" ") if t and t.lower() not in stopwords
    ).strip()


def apply_if_not_null(func, text, *args):
    return None if text is None else func(text, *args)


class DictionaryPreprocessor:
    def __init__(self, tables):
        def load_entries(table, separator):
            return {
                separator.join(row["line_text"].lower().split())
                for row in tables[table]
            }

        self.compounds = load_entries("compound_lines", " ")
        self.stopwords = load_entries("stopword_lines", "_")
        slang_rows = sorted(tables["slang_lines"], key=lambda row: row["line_no"])
        main_lines = [
            row["line_text"].strip() for row in slang_rows if row["list_name"] == "main"
        ]
        pairs = [
            re.split(r"\s*:\s*" if ":" in s else r"\s+", s, maxsplit=1)
            for s in main_lines
        ]
        valid_pairs = [
            pair for pair in pairs if len(pair) == 2 and all(pair) and pair[0][0] != "#"
        ]
        self.rules = list(dict(valid_pairs).items())

    def segmented(self, text):
        return segment(clean(text, self.rules), self.compounds)

    def process(self, text):
        segmented = apply_if_not_null(self.segmented, text)
        return apply_if_not_null(drop_stopwords, segmented, self.stopwords) or segmented


class TaggerPreprocessor(DictionaryPreprocessor):
    def __init__(self, tables):
        super().__init__(tables)
        self.features = {
            (row["context"], row["start_offset"]): (
                row["begin_weight"],
                row["inside_weight"],
            )
            for row in tables["tagger_features"]
        }
        rows = tables["tagger_transitions"]
        self.transitions = {
            row["from_tag"] + row["to_tag"]: row["weight"] for row in rows
        }

    def segmented(self, text):
        return segment_with_tagger(
            clean(text, self.rules), self.features, self.transitions
        )


def records(csv_text):
    reader = csv.reader(io.StringIO(csv_text.removeprefix("\ufeff"), newline=""))
    return [[field or None for field in record] for record in reader if record]


def column_names(csv_text):
    header = next(iter(records(csv_text)), [])
    return [(field or "").strip().lower().replace(" ", "_") for field in header]


def file_status(columns):
    if not columns:
        return "empty"
    if len(set(columns)) < len(columns):
        return "header_clash"
    return "ok" if {"comment", "text"} & set(columns) else "no_text_column"


def accepted_records(files):
    for file in files:
        columns = column_names(file["csv_text"])
        for record_no, record in enumerate(records(file["csv_text"])[1:], start=1):
            if file_status(columns) == "ok" and len(record) <= len(columns):
                values = dict(zip(columns, record))
                values["comment"] = values.get(
                    "comment" if "comment" in columns else "text"
                )
                yield (file["file_id"], record_no, file["split"]), values


def char_ngrams(text):
    text = "".join(
        " " if run.isspace() and len(run) > 1 else run
        for run in runs((text or "").lower(), str.isspace)
    )
    return Counter(text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1))


def fit_idf(texts, max_terms=30_000):
    counts = [char_ngrams(text) for text in texts]
    doc_freq = Counter(gram for count in counts for gram in count)
    term_freq = Counter()
    for count in counts:
        term_freq.update(count)
    eligible = [gram for gram in doc_freq if 2 <= doc_freq[gram] <= 0.95 * len(counts)]
    vocabulary = sorted(
        sorted(eligible, key=lambda gram: (-term_freq[gram], gram))[:max_terms]
    )
    return {
        gram: math.log((1 + len(counts)) / (1 + doc_freq[gram])) + 1
        for gram in vocabulary
    }


def tfidf_matrix(texts, idf, sublinear=True):
    columns = {term: column for column, term in enumerate(idf)}
    matrix = np.zeros((len(texts), len(idf)))
    for row, text in zip(matrix, texts):
        for gram, count in char_ngrams(text).items():
            if gram in idf:
                row[columns[gram]] = (
                    1 + math.log(count) if sublinear else count
                ) * idf[gram]
        row /= np.linalg.norm(row) or 1
    return matrix


def softmax(margins):
    return np.exp(margins) / np.exp(margins).sum(axis=-1, keepdims=True)


def predict_by_vote(margins):
    votes = [
        pair[0] if m > 0 else pair[1]
        for m, pair in zip(margins, [(0, 1), (0, 2), (1, 2)])
    ]
    return CLASSES[max(range(3), key=votes.count)]


class Release:
    def __init__(self, tables):
        self.idf = {row["term"]: row["idf"] for row in tables["saved_terms"]}
        self.layers = {}
        units = sorted(
            tables["saved_units"], key=lambda u: (u["layer_no"], u["unit_no"])
        )
        for name in ("logistic", "svm", "fnn"):
            groups = groupby(
                (u for u in units if u["model_name"] == name), lambda u: u["layer_no"]
            )
            layers = [list(layer) for _, layer in groups]
            weights = [
                np.array([row[f"{name}_weights"] for row in tables["saved_terms"]])
            ]
            weights += [
                np.array([unit["weights"] for unit in layer]).T for layer in layers[1:]
            ]
            self.layers[name] = list(
                zip(weights, ([u["bias"] for u in layer] for layer in layers))
            )

    def scores(self, model_name, text):
        activations = tfidf_matrix([text], self.idf)[0]
        for weights, biases in self.layers[model_name]:
            activations = np.maximum(activations, 0) @ weights + biases
        return (activations if model_name == "svm" else softmax(activations)).tolist()

    def label(self, model_name, text):
        scores = self.scores(model_name, text)
        return (
            predict_by_vote(scores)
            if model_name == "svm"
            else CLASSES[np.argmax(scores)]
        )

    def answer(self, request, preprocessor):
        model_name = apply_if_not_null(str.lower, request["model_name"])
        text = request["request_text"]
        errors = {
            "no_model": not model_name,
            "blank_text": not (text or "").strip(),
            "model_not_found": model_name not in self.layers,
        }
        status = next((error for error, failed in errors.items() if failed), "ok")
        label = (
            self.label(model_name, preprocessor.process(text))
            if status == "ok"
            else None
        )
        preview = text and text[:100] + "..." * (len(text) > 100)
        return request["request_id"], model_name, status, label, preview


def per_class_metrics(pairs):
    """Return precision, recall, F1 and support per class from (label, prediction) pairs."""
    label_counts = Counter(t for t, _ in pairs)
    pred_counts = Counter(p for _, p in pairs)
    true_positives = Counter(t for t, p in pairs if t == p)
    return {
        label: (
            true_positives[label] / max(pred_counts[label], 1),
            true_positives[label] / max(label_counts[label], 1),
            2 * true_positives[label] / (label_counts[label] + pred_counts[label]),
            label_counts[label],
        )
        for label in label_counts | pred_counts
    }


def macro_metrics(pairs):
    """Return the row count, accuracy, and macro-averaged precision, recall and F1."""
    means = np.mean(list(per_class_metrics(pairs).values()), axis=0)[:3].tolist()
    return len(pairs), sum(t == p for t, p in pairs) / len(pairs), *means


def macro_f1(pairs):
    return macro_metrics(pairs)[-1]
