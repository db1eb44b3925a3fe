"""Corpus operators against plain versions, on small rows that the tests make up."""

import collections
import hashlib
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketbars.llm import (chat, cross_entropy, decontamination, divergence, licenses, packing, repair, secret_scan,
                            simhash)
from marketbars.llm.components import connected_components
from marketbars.llm.encoding import TextEncoder
from marketbars.llm.queries import LICENSE_PHRASES, tokenizer_file
from marketbars.session import scratch_path

WORDS = "the of and river stone light under seven walks slowly green house with bread market town old".split()
DOCS = "doc_id long, text string, lang string, key string, sequence_id long, component_id long, label string"


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", "."]) for _ in range(n))


def frame(spark, texts, ids=None):
    """Documents whose further columns have names that operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", None, 1, 2, "x") for i, t in zip(ids, texts)], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, odd white space."""
    texts = [None, "", " ", "one", "one", "a\n\nb  c", "tab\tand\r\nline ", prose(1, 90), prose(1, 90), "é" * 30 + " 日本 語。",
             prose(2, 60_000), "x" * 4000]
    return frame(spark, texts, [None, 1, 2, 3, 3, 5, 6, 7, 8, 9, 10, None])


def encoded(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_archive_round_trip(spark, odd_docs):
    path = scratch_path(spark, "archive")
    repair.write_archive(odd_docs, path, tokenizer_file(), end_id=2, shard_ids=5000)
    rows = sorted(repair.read_archive(spark, path).collect(), key=lambda r: r.start)
    want = collections.Counter((i, len(ids) + 1, checksum([*ids, 2])) for i, ids in encoded(odd_docs))
    assert collections.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)


def test_archive_reads_single_ranges():
    pick = np.random.default_rng(3)
    ids = np.concatenate([np.tile([5, 6, 7, 8], 300), pick.integers(3, 40, 3000), np.full(500, 9), [2]]).astype(np.uint16)
    symbols, rules = repair.compress(ids, 100, 2, least=4)
    lengths = repair.rule_lengths(rules, 100)
    assert len(symbols) < len(ids) / 2
    assert (repair.expand(symbols, rules, lengths, 100) == ids).all()
    shard = {"first_rule": 100, "symbols": symbols.tobytes(), "rules": rules.tobytes(), "rule_lengths": lengths.tobytes()}
    for start, length in ((0, 1), (17, 900), (1199, 3), (len(ids) - 2, 2)):
        assert (repair.read_range(shard, start, length) == ids[start:start + length]).all()


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    """Ids equal the tokenizer's own, also beside odd white space, for far fewer calls than there are words."""
    words = [f"{a}{b}{c}" for a in ("sel", "Über", "12", "(x") for b in ("", "ta", "'s", "\u0120") for c in range(60)]
    texts = [" ".join(words), " ".join(words[::-1]) + " ", "one\t", "a one\t", " one\u00a0", " ", "", "a\nb c.\n", "x <|endoftext|> y",
             "two  spaces", "\u3000wide gap", "a b\u0085", " \u0301accent alone"]
    encoder, asked = TextEncoder(tokenizer_file()), []
    each = encoder._encode_each
    monkeypatch.setattr(encoder, "_encode_each", lambda some: asked.extend(some) or each(some))
    ids, lengths = encoder.encode(pa.array(texts))
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])
    assert len(asked) < len(words) / 8


def test_packing_places_every_id_once(spark, odd_docs):
    pieces = packing.pack_documents(odd_docs, tokenizer_file(), size=1024, end_id=0).collect()
    want = collections.Counter((i, len(ids) + 1) for i, ids in encoded(odd_docs))
    assert collections.Counter((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0) == want
    long = next(ids for i, ids in encoded(odd_docs) if i == 10) + [0]
    own = [p for p in pieces if p.doc_id == 10]
    assert sum(p.length for p in own) == len(long)
    assert all(checksum(long[p.start:p.start + p.length]) == p.ids_crc32 for p in own)
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for parts in by_sequence.values():
        parts.sort()
        total = sum(n for _, n in parts)
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert total <= 1024 and total & (total - 1) == 0


def test_golay_keys_find_every_pair_within_three_bits():
    pick = np.random.default_rng(5)
    one = pick.integers(0, 2**63, 500, dtype=np.uint64)
    other = one.copy()
    for _ in range(3):
        other ^= np.uint64(1) << pick.integers(0, 64, 500, dtype=np.uint64)
    looked_up, filed = collections.defaultdict(set), collections.defaultdict(set)
    for row, key, _ in zip(*simhash.search_keys(one)):
        looked_up[row].add(key)
    for row, key, own in zip(*simhash.search_keys(other)):
        if own:
            filed[row].add(key)
    assert all(looked_up[i] & filed[i] for i in range(500))


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", prose(0, 3)] + [prose(i // 6, 300) + f" {i}" * (i % 3) for i in range(150)]
    docs = frame(spark, texts, [*range(10, 10 + len(texts))])
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    group = {i: i for i in found}
    changed = True
    while changed:
        changed = False
        for a in found:
            for b in found:
                if (found[a][0] ^ found[b][0]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {i: c for i, (_, c) in found.items()} == group
    assert found[10] == found[11] == (0, 10)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_a_doc_id_with_two_texts_loses_only_the_copy(spark):
    one, two = prose(1, 300), prose(2, 300)
    kept = simhash.drop_near_duplicates(frame(spark, [one, one, two, two], [1, 5, 5, 7]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, one), (5, two)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 230)}}


def test_quality_measures_and_verdicts(spark):
    good = [prose(i, 200) for i in range(30)]
    odd = [None, "", "a\na\n\n \na", "one two three " * 40, " | ".join(f"x{i}yz$$$" for i in range(120))]
    rows = {r.doc_id: r for r in divergence.judge_quality(frame(spark, good + odd)).collect()}
    for i, text in enumerate(good + odd):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(triples)
        repeated = {k for i, t in enumerate(triples) if times[t] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert rows[i][1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                len(lines) - len(set(lines)), len(repeated))
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert all(rows[i].kept for i in range(30) if not rows[i].base_failed)
    assert not any(rows[30 + i].kept for i in range(5)) and not rows[34].base_failed


def test_benchmark_items_are_found_whole_and_edited(spark):
    items = [(i, prose(1000 + i, 30) + f". Answer number{i} is word{i} indeed.") for i in range(20)] + [(50, None), (51, " ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    inside = prose(1, 100) + " " + items[4][1].upper() + " " + prose(2, 500)
    only_question = prose(3, 50) + " " + items[5][1].split(". Answer")[0] + " " + prose(4, 50)
    docs = frame(spark, [None, "", prose(5, 800), inside, only_question, "*** " + items[6][1].replace(",", "")])
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(3, 4), (5, 6)}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 4]


def test_benchmark_items_with_a_changed_word_in_a_short_answer(spark):
    questions = [prose(2000 + i, 30) + "." for i in range(4)]
    answers = ["Opal ruby jade.", "Opal ruby jade onyx.", "Zinc agate iron gold tin.", "Opal ruby jade."]
    benchmark = spark.createDataFrame([(i, f"{q} {a}") for i, (q, a) in enumerate(zip(questions, answers))], "item_id long, text string")
    there = ["Opal ruby lead.", "Opal lead jade onyx.", "Zinc agate lead gold tin.", "Opal lead lead."]
    docs = frame(spark, [f"{prose(i, 50)} {q} {a} {prose(9 + i, 50)}" for i, (q, a) in enumerate(zip(questions, there))])
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2)}


def test_compression_leaves_no_frequent_pair():
    ids = np.random.default_rng(1).zipf(1.3, 60_000) % 500 + 3
    symbols, rules = repair.compress(ids, first_rule=1000, end_id=2)
    pairs = collections.Counter(zip(symbols[:-1].tolist(), symbols[1:].tolist()))
    runs = {p for p in pairs if p[0] == p[1]}  # places of equal pairs overlap
    assert max(n for p, n in pairs.items() if p not in runs) < repair.LEAST_PAIRS
    assert (repair.expand(symbols, rules, repair.rule_lengths(rules, 1000), 1000) == ids).all()


def test_pipeline_runs_on_odd_tables(spark, odd):
    """All stages over nulls, repeated rows and broken keys; packing returns pieces of what is left."""
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, odd)
    documents = {r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()}
    rows = packed.select("doc_id", "sequence_id", "length", "sequence_length").collect()
    filled = collections.Counter()
    for r in rows:
        filled[r.sequence_id, r.sequence_length] += r.length
    assert 100 < len({r.doc_id for r in rows}) and {r.doc_id for r in rows} <= documents
    assert all(n == size for (_, size), n in filled.items())


def test_benchmark_search_equals_one_without_pruning(spark, monkeypatch):
    items = {i: prose(500 + i, 12 + i) + f" mark{i % 3}." for i in range(14)}
    benchmark = spark.createDataFrame([*items.items(), (1, items[1]), (50, None), (51, " ")], "item_id long, text string")
    texts = [prose(i, 30) + " " + " ".join(items[i % 14].split()[:4 + i]) + " " + prose(90 + i, 40) for i in range(20)]
    match = decontamination.Match(threshold=0.85, overlap=0.0)
    words = {i: [w.strip(",.").lower() for w in t.split()] for i, t in items.items()}
    mean = np.mean([len(w) for w in words.values()])
    holders = collections.Counter(w for own in words.values() for w in set(own))

    def weights(own):
        count = collections.Counter(own)
        raw = {w: np.log1p((14 - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len(own) / mean))
               for w, n in count.items()}
        return {w: x / sum(raw.values()) for w, x in raw.items()}

    step = max(16, *map(len, words.values()))
    want = {}
    for doc, text in enumerate(texts):
        own = [w.strip(",.").lower() for w in text.split()]
        for i, known in words.items():
            best = max(sum(x for w, x in weights(known).items() if w in own[at:at + 2 * step]) for at in range(0, len(own), step))
            if best >= match.threshold:
                want[doc, i] = pytest.approx(best, rel=1e-6)
    assert 20 < len(want) < 14 * 20
    monkeypatch.setattr(decontamination, "ENTRIES", 64)
    for size in (1 << 15, 4):  # the benchmark as one index, and as several
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        found = decontamination.find_benchmark_items(frame(spark, texts), benchmark, match).collect()
        assert {(r.doc_id, r.item_id): r.score for r in found} == want


def test_cross_entropy_prefers_the_target(spark):
    other = "zinc opal ruby jade onyx agate".split()
    texts = [prose(i, 80) for i in range(30)] + [" ".join(random.Random(i).choices(other, k=80)) for i in range(30)] + [None, ""]
    targets = spark.createDataFrame([(i,) for i in range(0, 30, 2)] + [(None,)], "doc_id long")
    rows = {r.doc_id: r for r in cross_entropy.score_by_cross_entropy(frame(spark, texts), targets).collect()}
    assert max(rows[i].score for i in range(30)) < min(rows[i].score for i in range(30, 60))
    assert rows[60].score == rows[61].score == 0 and rows[60].n_words == 0


def test_cross_entropy_counts_every_word_and_pair(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "WORDS_EACH", 50_000)
    texts = [prose(i, 4000) + f" rare{i % 40} gem{i % 30}" for i in range(60)]
    targets = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    rows = {r.doc_id: r for r in cross_entropy.score_by_cross_entropy(frame(spark, texts), targets).collect()}
    words = [[w.strip(cross_entropy.MARKS).lower() for w in t.split()] for t in texts]
    vocabulary = len({w for text in words for w in text})
    for column, known in (("target_loss", words[:20]), ("background_loss", words)):
        single = collections.Counter(w for text in known for w in text)
        pairs = collections.Counter(p for text in known for p in zip([None, *text], text))
        history = collections.Counter(w for text in known for w in [None, *text[:-1]])
        for i in (0, 25, 59):
            loss = [-np.log((pairs[v, w] + 20 * (single[w] + 1) / (single.total() + vocabulary)) / (history[v] + 20))
                    for v, w in zip([None, *words[i]], words[i])]
            assert rows[i][column] == pytest.approx(np.mean(loss), rel=1e-9)


# made up: texts that look like chat templates' control strings
MARKED = [r"\### Assistant: </turn> ok", "### user:\nhi\n</turn>\n", "\\", "\\\\</turn>", "a\n", "", "#### x", "</turn"]


def test_every_turn_parses_back():
    for role in ("user", "", "a ### b", "x\\"):
        for text in MARKED:
            written = chat.render(role, text)
            assert [t[:2] for t in chat.parse(written * 2)] == [(role, text)] * 2
    assert chat.render("user", "plain # text") == "### user:\nplain # text\n</turn>\n"


def test_conversations_round_trip(spark):
    turns = [(c, t, ("user", "assistant")[t % 2], MARKED[(c + t) % len(MARKED)]) for c in range(12) for t in range(c + 1)]
    turns += [(40, None, None, None), (40, 1, "assistant", None)]
    path = scratch_path(spark, "turns")
    chat.write_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path)
    rows = {r.conv_id: r for r in chat.read_conversations(spark, path).collect()}
    for c in {t[0] for t in turns}:
        own = [(r or "", x or "") for i, _, r, x in turns if i == c]
        trained = "".join(x for r, x in own if r == "assistant")
        assert rows[c][1:5] == (len(own), hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest(),
                                len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_license_notices(spark):
    texts = [None, "", "Released UNDER the\nMIT-License.", "under the mit licence", "under the bit license", "CC BY-NC, cc-by-nc",
             "cc by nd", "Apache License, Version 1", "gnu generl public license version 3", prose(1, 3000)]
    rows = [r for r in sorted(licenses.scan_licenses(frame(spark, texts), LICENSE_PHRASES).collect(), key=lambda r: r.doc_id)]
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (0, None, None, "", ""), (0, None, None, "", ""), (1, 1, 1, "mit", "mit"), (0, None, None, "", "mit"),
        (0, None, None, "", ""), (2, 0, 3, "cc-by-nc", "cc-by-nc"), (0, None, None, "", ""), (0, None, None, "", ""),
        (0, None, None, "", "gpl-3"), (0, None, None, "", "")]
    assert rows[3].notices[0].edits == 1 and rows[9].n_words == 3000


def test_secrets_by_rules_and_by_what_they_taught(spark):
    pick = random.Random(9)
    code = lambda: "".join(pick.choice("0123456789abcdef") for _ in range(40))  # made up: no credential of anything
    texts = [f"{prose(i, 20)} token = \"{code()}\" {prose(i, 5)}" for i in range(120)]
    texts += [f"{prose(i, 20)} see host{i}.mail.example.com {prose(i, 5)}" for i in range(120)]
    texts += [None, "", f"und {code().upper()} so", "password: token: abcdefgh"]
    docs = frame(spark, texts)
    model = secret_scan.train_secrets(docs)
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(docs, model).collect()}
    assert all((rows[i].n_assign, rows[i].n_hex) == (1, 1) for i in range(120))
    assert sum(rows[i].spans != "" for i in range(120, 240)) <= 2
    assert rows[240].spans == rows[241].spans == rows[243].spans == ""
    assert rows[240].base_sha256 == hashlib.sha256(b"").hexdigest()
    kept = secret_scan.redact_secrets(docs, model)
    assert kept.columns == docs.columns
    assert all("[secret]" in r.text and "token" not in r.text for r in kept.where("doc_id < 120").collect())


def test_secrets_are_learnt_from_all_examples(spark):
    """Few examples start the network; the rest still teach it, and alike in any order."""
    pick = random.Random(5)
    code = lambda mark: mark + "".join(pick.choice("GHJKLMNP23456789") for _ in range(24))  # made up: no credential of anything
    texts = [f"see token: {code('zq')} now" for _ in range(900)] + [f"see {code('ab')} now" for _ in range(900)]
    few = secret_scan.Training(examples=40, group=300)
    model, again = (secret_scan.train_secrets(frame(spark, t), few) for t in (texts, texts[::-1]))
    start = secret_scan.train_secrets(frame(spark, texts), secret_scan.Training(examples=40, passes=0))
    fresh = [secret_scan.characters(before + code(mark) + " now", len(before), len(before) + 26)
             for before, mark in (("see token: ", "zq"), ("see ", "ab")) for _ in range(200)]
    found, at_first = model.secret(fresh), start.secret(fresh)
    assert (model.net.weights == again.net.weights).all() and model.threshold == again.threshold
    assert found[:200].mean() >= 0.9 and found[200:].mean() <= at_first[200:].mean()
    assert (model.net.weights != start.net.weights).any()


def test_secrets_without_a_digit(spark):
    texts = ["see deadbeefdeadbeefdeadbeef now", "a" * 30, "a" * 23]  # made up: no credentials of anything
    model = secret_scan.train_secrets(frame(spark, texts))
    rows = secret_scan.scan_secrets(frame(spark, texts), model).orderBy("doc_id").collect()
    assert [(r.n_hex, r.spans) for r in rows] == [(1, "hex:4:28"), (1, "hex:0:30"), (0, "")]


def test_secrets_that_a_rule_covers_in_part():
    token = "Zq/Xw/0123456789abcdef01234567/Kv/Rt"  # made up, like the tokens below: no credentials of anything
    every = SimpleNamespace(secret=lambda examples: np.ones(len(examples), bool))
    known, spans = secret_scan._all_spans(pa.array([f"see {token} now"]), every)[0]
    assert known == [(10, 34, "hex")] and spans == [(4, 4 + len(token), "learnt"), *known]


def test_the_wanted_share_of_secrets_is_found_when_they_are_hard_to_tell():
    pick = random.Random(4)
    examples = [b"\x01" + "".join(pick.choices("abcdef0123456789", k=20)).encode() + b"\x01" for _ in range(500)]
    labels = np.arange(500) % 5 == 0
    model = secret_scan.SecretModel(examples, labels, secret_scan.Training())
    held = np.sort(np.concatenate([np.flatnonzero(labels)[::5], np.flatnonzero(~labels)[::5]]))
    assert model.secret([examples[i] for i in held])[labels[held]].mean() >= 0.98


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_notices_equal_a_search_of_every_place(spark):
    draws, phrases, texts = np.random.default_rng(3), list(licenses.NOTICES), []
    for _ in range(150):  # made-up misspellings, some beyond the allowed edits
        letters = list(phrases[draws.integers(len(phrases))])
        for _ in range(draws.integers(5)):
            at = draws.integers(len(letters))
            letters[at] = str(draws.choice(["", "x", letters[at] * 2]))
        texts.append(" ".join(["some words", *"".join(letters).split(), "and more"]))
    texts += ["under teh mit license", "under the bit license"]

    def labels(text):
        words, found = text.split(), set()
        for phrase, label in licenses.NOTICES.items():
            fixed = {w for w in phrase.split() if len(w) <= 3} - licenses.COMMON
            for a in range(len(words)):
                for b in range(a + 1, len(words) + 1):
                    part = words[a:b]
                    if fixed <= set(part) and _edits(" ".join(part), phrase) <= len(phrase) // 10:
                        found.add(label)
        return ",".join(sorted(found))

    rows = sorted(licenses.scan_licenses(frame(spark, texts), {}).collect(), key=lambda r: r.doc_id)
    expected = [labels(t) for t in texts]
    assert [r.labels for r in rows] == expected
    assert expected[-2:] == ["mit", ""] and 30 < sum(map(bool, expected)) < 150


def test_places_of_many_notices_in_one_text(spark):
    text = "x " + "under the mit license " * 3000
    row = licenses.scan_licenses(frame(spark, [text]), LICENSE_PHRASES).first()
    assert (row.n_base, row.first_word, row.last_word) == (3000, 1, 1 + 4 * 2999)
    assert {(n.first_word, n.n_words) for n in row.notices} == {(1 + 4 * i, 4) for i in range(3000)}


@pytest.mark.parametrize("segment", range(4))
def test_large_groups_of_one_key_keep_all_links(segment):
    draws = np.random.default_rng(segment)
    shared = np.uint64(0xFFFF << 16 * segment)
    prints = draws.integers(0, 2**64, 1500, dtype=np.uint64) | shared
    free = [b for b in range(64) if b // 16 != segment]
    for i in range(0, 700):  # likes of other fingerprints, one to four bits away
        bits = draws.choice(free, 1 + i % 4, replace=False)
        prints[i] = prints[700 + i] ^ np.uint64(sum(1 << int(b) for b in bits))
    prints = np.unique(prints)

    def groups(links):
        parent = {int(p): int(p) for p in prints}
        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in links:
            for x, y in zip(a.tolist(), b.tolist()):
                low, high = sorted((root(x), root(y)))
                parent[high] = low
        return [root(int(p)) for p in prints]

    assert groups(simhash._group_links(prints, 2 * segment << 28, 3)) == groups(simhash._spanning_links(prints, 3))
