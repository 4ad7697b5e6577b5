"""The queries over the corpus tables against plain Python over the same rows, and their accuracy on held-out ones."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from paylens.llm import queries
from paylens.llm.chat import format_conversations, formatting_digest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}  # A to Z alone


def remainder(key, modulus):
    return zlib.crc32(str(key).encode()) % modulus


@pytest.fixture(scope="module")
def read(spark, tiny_dir):
    return lambda name: spark.read.parquet(f"{tiny_dir}/{name}.parquet").collect()


@pytest.fixture(scope="module")
def texts(read):
    return {r.doc_id: r.text or "" for r in read("documents")}


def test_line_cleaning_measures(spark, tiny_dir, texts):
    def measures(text):
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
                len(repeated), failed)

    rows = queries.line_cleaning(spark, tiny_dir).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == {
        key: measures(text) for key, text in texts.items()}
    assert not any(r.kept and r.base_failed for r in rows)


def test_benchmark_overlap(spark, tiny_dir, texts, read):
    windows = defaultdict(set)
    for item in read("benchmark"):
        words = PLAIN_WORD.findall((item.text or "").translate(UPPER))
        for i in range(max(len(words) - 12, min(len(words), 1))):
            windows[tuple(words[i:i + 13])].add(str(item.item_id))
    sizes = {len(window) for window in windows}

    def overlap(text):
        words = PLAIN_WORD.findall(text.translate(UPPER))
        hit, items = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        return (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                bool(hit) and 20 * len(hit) >= len(words))

    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
           for r in queries.benchmark_overlap(spark, tiny_dir).collect()}
    assert got == {key: overlap(text) for key, text in texts.items()}


def test_text_probabilities_base(spark, tiny_dir, texts):
    tokens = {key: [*WORD.findall(text.translate(UPPER)), None] for key, text in texts.items()}
    counts = Counter(t for key, found in tokens.items() if remainder(key, 10) for t in found)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in queries.text_probabilities(spark, tiny_dir).collect()}
    assert rows.keys() == texts.keys()
    for key, found in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found)
        row = rows[key]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            remainder(key, 10) == 0, len(found), sum(counts[t] > 0 for t in found), total)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score < 0


def test_source_mix_targets(spark, tiny_dir, read):
    sizes = defaultdict(int)
    for r in read("documents"):
        sizes[r.source] += len(WORD.findall(r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, left, targets = {s: i % 3 + 1 for i, s in enumerate(order)}, sum(sizes.values()), {}
    while over := [s for s in weights if s not in targets and 3 * sizes[s] < left * weights[s] / sum(
            w for x, w in weights.items() if x not in targets)]:
        targets |= {s: 3 * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(targets.values())
    share = left / max(1, sum(w for s, w in weights.items() if s not in targets))
    targets = {s: targets.get(s, share * weights[s]) for s in order}
    taken = Counter()
    for r in queries.source_mix(spark, tiny_dir).collect():
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] + 50 for s in order)


def test_page_archives(spark, tiny_dir, read):
    pages = {r.page_id: (r.html or "").encode() for r in read("pages")}
    first = {}
    for key in sorted(pages):
        first.setdefault(pages[key], key)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in queries.page_archives(spark, tiny_dir).collect()}
    assert got == {key: (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), *(
        ("response", None) if first[body] == key else ("revisit", first[body]))) for key, body in pages.items()}


def test_conversations_read_back(spark, tiny_dir, read):
    turns = defaultdict(list)
    for r in sorted(read("conversations"), key=lambda r: (r.conv_id, r.turn)):
        turns[r.conv_id].append((r.role or "", r.text or ""))
    table = spark.read.parquet(f"{tiny_dir}/conversations.parquet")
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
           for r in formatting_digest(format_conversations(table)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    learned = {key: "".join(text for role, text in said if role == "assistant") for key, said in turns.items()}
    assert got == {key: (len(said), sha("".join(f"{role}\n{text}\n" for role, text in said)), len(learned[key]), sha(learned[key]))
                   for key, said in turns.items()}


def test_models_hold_on_rows_they_did_not_learn_from(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").collect()
    languages = {r.doc_id: r.lang for r in read("documents")}
    found = queries.languages(spark, small_dir).collect()
    assert all(r.held_out == (remainder(r.doc_id, 3) == 1) for r in found) and len(found) == len(languages)
    held = [r.lang_pred == languages[r.doc_id] for r in found if r.held_out and languages[r.doc_id] and r.lang_pred != "und"]
    assert sum(held) >= 0.9 * len(held)
    quality = {r.doc_id: r.quality for r in read("labels")}
    found = queries.quality_scores(spark, small_dir).collect()
    assert all(r.held_out == (remainder(r.doc_id, 4) == 2) and r.predicted == (r.score >= 0.7) for r in found)
    held = [r.predicted == quality[r.doc_id] for r in found if r.held_out and quality.get(r.doc_id) is not None]
    assert sum(held) >= 0.9 * len(held)
