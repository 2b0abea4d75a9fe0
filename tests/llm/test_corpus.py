"""Corpus operators against plain Python versions, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm.components import connected_components
from feedwright.llm.fingerprints import neighbour_fingerprints
from feedwright.llm.language_model import score_texts
from feedwright.llm.line_dedup import drop_shared_lines
from feedwright.llm.mixing import mix_sources, source_rates
from feedwright.llm.near_copies import near_copy_groups, signatures
from feedwright.llm.packing import pack_pieces, token_pieces
from feedwright.llm.quality_classifier import judge_quality, keep_good_documents
from feedwright.llm.quality_rules import judge_by_rules
from feedwright.llm.storage import new_shared_dir
from feedwright.llm.token_shards import EliasFano, read_token_shards, write_token_shards
from feedwright.llm.tokens import TextEncoder
from feedwright.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, size string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented prose with exact and near copies, shared lines, odd white space, and null, empty and long texts."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("aeiounrst", k=draw.randint(1, 7))) for _ in range(400)]
    line = lambda n: " ".join(draw.choices(vocabulary, k=n)).capitalize() + "."
    shared = line(12)
    made = {i: "\n".join([line(draw.randint(3, 40)), shared if i % 3 else line(8), line(20)]) for i in range(60)}
    for i in range(60, 90):  # near copies of one text
        changed = made[0].split(" ")
        changed[draw.randrange(len(changed))] = "changed"
        made[i] = " ".join(changed)
    made |= {90: made[1], 91: made[1].upper(), 92: None, 93: "", 94: " \t\n ", 95: "one two", 96: "One  two", 97: "É é\n\nÉ É"}
    made |= {98: line(9000), 99: "la " * 500, 100: f"  {shared.upper()}\t\r\n{shared}"}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], "a" if i % 4 else None, len(t or ""), "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_stay_in_the_smallest_document(docs, nothing, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for least in (2, 3):
        for row in drop_shared_lines(docs, min_documents=least).collect():
            lines = (texts[row.doc_id] or "").split("\n")
            kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < least or min(holders[key(x)]) == row.doc_id]
            assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
            assert (row["copy"], row.size) == ("x", "y")
    assert drop_shared_lines(nothing).count() == 0


def test_fingerprints_estimate_weighted_jaccard(docs, nothing, texts):
    rows = {r.doc_id: r for r in neighbour_fingerprints(docs, blocks=5).collect()}
    order, gaps, seen = sorted(texts), [], {}

    def likeness(one, other):
        a, b = Counter(words(one)), Counter(words(other))
        return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0

    assert list(sorted(rows)) == order
    for i, following in zip(order, order[1:] + order[:1]):
        text, other, row = texts[i] or "", texts[following] or "", rows[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert seen.setdefault(text, row.fingerprint) == row.fingerprint
        gaps += [row.near_edited - likeness(text, edited), row.near_next - likeness(text, other)]
    assert abs(np.mean(gaps)) < 0.02 and np.std(gaps) < 0.06
    assert neighbour_fingerprints(nothing).count() == 0


def test_language_model_matches_a_plain_trie(docs, nothing, texts):
    held_out = F.col("doc_id") % 10 == 0
    rows = {r.doc_id: r for r in score_texts(docs, held_out, block_bytes=20_000).collect()}
    follows, counts = [defaultdict(Counter) for _ in range(6)], Counter()
    stream = lambda text: b"\0" * 5 + (text or "").encode() + b"\xff"
    tokens = lambda text: words((text or "").translate(LOWER)) + [None]
    for i, text in texts.items():
        if i % 10:
            counts.update(tokens(text))
            data = stream(text)
            for at in range(5, len(data)):
                for size in range(6):
                    follows[size][data[at - size : at]][data[at]] += 1

    def price(context, symbol):
        out, score = set(), 0.0
        for size in reversed(range(6)):
            left = {s: c for s, c in follows[size].get(context[5 - size :], {}).items() if c and s not in out}
            if symbol in left:
                return score + math.log10((left[symbol] - 0.5) / sum(left.values()))
            if left:
                score += math.log10(0.5 * len(left) / sum(left.values()))
            out |= set(left)
        return score - math.log10(256 - len(out))

    total = sum(counts.values())
    for i, text in texts.items():
        row, data = rows[i], stream(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i % 10 == 0, len(tokens(text)), total)
        assert row.n_known == sum(counts[t] > 0 for t in tokens(text))
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(text))
        assert row.base_score == pytest.approx(base)
        if len(data) < 3000:
            assert row.score == pytest.approx(sum(price(data[at - 5 : at], data[at]) for at in range(5, len(data))))
    assert score_texts(nothing, held_out).count() == 0


def test_packed_pieces_cover_documents_without_gaps(docs, nothing, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = pack_pieces(token_pieces(docs, TOKENIZER, capacity=256), capacity=256, group_pieces=60).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for row in sorted(pieces[i], key=lambda r: r.piece):
            part = np.array(ids[at : at + row.length], "<u4").tobytes()
            assert row.start == at and row.ids_crc32 == zlib.crc32(part)
            at += row.length
        assert at == len(ids) and (len(pieces[i]) == 1) == (len(ids) <= 256)
    for placed in sequences.values():
        at = 0
        for row in sorted(placed, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 3
    assert pack_pieces(token_pieces(nothing, TOKENIZER)).count() == 0


def test_token_files_give_documents_back(spark, docs, nothing, texts):
    tokenizer, path, start = Tokenizer.from_file(TOKENIZER), new_shared_dir(spark, "shards"), 0
    rows = read_token_shards(spark, write_token_shards(docs, path, TOKENIZER, end_id=2, shards=4), path).collect()
    for row in sorted(rows):
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(rows) == len(texts)
    path = new_shared_dir(spark, "shards")
    assert read_token_shards(spark, write_token_shards(nothing, path, TOKENIZER, 2, 2), path).count() == 0


@pytest.mark.parametrize("values", [[0], [5], [1, 1, 1], list(range(0, 9000, 7)), [3, 70_000, 70_001, 9_000_000]])
def test_elias_fano_selects_every_value(values):
    index = EliasFano.encode(np.array(values), values[-1])
    assert index.select(np.arange(len(values))).tolist() == values


def test_text_encoder_equals_its_tokenizer():
    encoder = TextEncoder(TOKENIZER)
    for text in ["a  b ", " a\n b", "x <|endoftext|> y", "é\xa0 b", "it's 'll 12 3.4", "\u3000 x", "a\u0085 c", "   ", "n\r\n\r\n m"]:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_near_copy_groups_match_all_pairs(docs, nothing, texts):
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    for i in sorted(texts):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in texts}
    assert near_copy_groups(nothing).count() == 0


def test_similar_sets_share_a_signature():
    draw, none = np.random.default_rng(3), (np.zeros(0, np.uint64), np.zeros(0))
    for size in [*range(1, 40), 63, 64, 65, 85, 100, 257, 1000]:
        for _ in range(20):
            pool = np.unique(draw.integers(0, 2**64, 2 * size + 2, np.uint64, endpoint=False))
            draw.shuffle(pool)
            out, new = int(draw.integers(0, size // 4 + 1)), int(draw.integers(0, size // 3 + 1))
            one, other = np.sort(pool[:size]), np.sort(pool[out : size + new])
            if (size - out) / (size + new) >= 0.75:
                assert np.intersect1d(signatures(one, 0.75, none), signatures(other, 0.75, none)).size


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 45), (45, 50), (60, 60), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {45: 40, 50: 40}


def test_rules_count_exactly_and_keep_regular_texts(docs, nothing, texts):
    for row in judge_by_rules(docs).collect():
        text, w, places, covered = texts[row.doc_id] or "", words(texts[row.doc_id]), defaultdict(list), set()
        for k in range(len(w) - 4):
            places[tuple(w[k : k + 5])].append(k)
        for same in places.values():
            covered |= {k + step for k in same for step in range(5) if len(same) > 1}
        lines = [x for x in text.split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and row.n_repeat_words == len(covered)
        assert row.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert row.kept == (not row.base_failed) or row.doc_id == 97
    assert judge_by_rules(nothing).count() == 0


def test_mix_reaches_its_shares_and_repeats_itself(spark, nothing):
    rows = [(i, "word " * 20, "en", "large" if i % 10 else None, 100, "x", "y") for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, source_rates(docs, smoothing=0.0))
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert shares["large"] == pytest.approx(10_000, rel=0.05) and shares[None] == pytest.approx(10_000, rel=0.1)
    spread = Counter(r["count"] for r in mixed.where("source is null").groupBy("doc_id").count().collect())
    assert spread[5] / 2000 == pytest.approx(math.exp(-5) * 5**5 / 120, abs=0.03)
    assert mixed.exceptAll(mix_sources(docs, source_rates(docs, smoothing=0.0))).count() == 0
    assert mix_sources(nothing, source_rates(nothing)).count() == 0


def test_quality_is_recognised_in_documents_without_labels(spark, data_dir, nothing):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").where("quality is not null")
    judged = judge_quality(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right, rows = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.95
    assert keep_good_documents(nothing, labels).count() == 0
    assert judge_quality(docs.limit(5), labels.limit(0)).where("kept").count() == 5


def test_pages_follow_the_longest_rule_or_their_hosts_company(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    rows = [(1, "http://Good.com/a?b", ""), (2, "http://bad.net/x/1", ""), (3, "http://farm.org/1", link("bad.net")),
            (4, "http://fine.org/", None), (5, None, None), (6, "no address", ""), (7, "http://sub.bad.net/x/#y", ""), (8, "x://bad.net", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, {"com/": "allow", "bad.net/x/": "block"}).collect()}
    assert found[1] == ("good.com", "/a", "com/", "allow") and found[2] == ("bad.net", "/x/1", "bad.net/x/", "block")
    assert found[3] == ("farm.org", "/1", None, "block") and found[4] == ("fine.org", "/", None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow") and found[7][2:] == ("bad.net/x/", "block")
    assert found[8][:3] == ("bad.net", "", None)
    empty = pages.limit(0)
    assert filter_urls(empty, {"com/": "allow"}).count() == 0


def test_farms_are_blocked_however_many_pages_they_have(spark):

    def link(*hosts):
        return "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)

    ring = [f"ring{i}.org" for i in range(12)]
    html = {"farm.org": link("bad.net"), "www.large.org": link("bad.net"), "second.org": link("farm.org"), "plain.org": ""}
    html |= {host: link("bad.net", *(other for other in ring if other != host)) for host in ring}
    html |= {"blog.org": link("bad.net", "plain.org", "unseen.org", "elsewhere.org"), "part.net": link("www.part.net"), "www.part.net": link("part.net")}
    sizes = {"www.large.org": 300, "part.net": 9, "www.part.net": 9}
    urls = [(f"http://{host}/{i}", text) for host, text in html.items() for i in range(sizes.get(host, 1))]
    urls += [(f"http://bad.net/x/{i}", "") for i in range(3)] + [("http://part.net/x/1", "")]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(urls)], "page_id long, url string, html string")
    judged = filter_urls(pages, {"net/x/": "block"}).where("rule is null").select("host", "verdict").distinct().collect()
    assert {r.host for r in judged if r.verdict == "block"} == {"farm.org", "www.large.org", "second.org", *ring}
    assert {r.host for r in judged if r.verdict == "allow"} == {"plain.org", "blog.org", "part.net", "www.part.net"}


@pytest.mark.parametrize("junk", [3, 6])
def test_sources_full_of_junk_get_no_higher_limits(spark, junk):
    """Invented texts: a hot source with 30 or 60 % symbol junk, a small one, regular ones, and one of long words throughout."""
    plain = [f"{'abcdefgh'[i % 8] * 4}{i}" for i in range(60)]
    spoilt = [word + "#" * (i % 2) for i, word in enumerate(plain)]
    rows = [(i, " ".join(spoilt if i % 10 < junk else plain), "en", "hot") for i in range(1000)]
    rows += [(1000 + i, " ".join(plain), "en", "abc"[i % 3]) for i in range(750)]
    rows += [(2000 + i, " ".join(spoilt if i % 2 else plain), "en", "small") for i in range(10)]
    rows += [(3000 + i, " ".join(word * 7 + "z" * (i % 40) for word in plain), "th", "long") for i in range(300)]
    judged = judge_by_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(judged) == len(rows) and all(row.kept == (row.n_symbols == 0) for row in judged)


def test_short_lines_repeated_between_others_are_rejected(spark):
    """Invented menu pages: every other line is the same two words, so no longer run of words repeats."""
    menu = "\n".join(f"item{i} has number{i} here{i}\nRead more" for i in range(50))
    plain = "\n".join(f"item{i} has number{i} here{i}" for i in range(100))
    rows = [(i, plain if i else menu, "en", "web") for i in range(50)]
    judged = judge_by_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {0} and not any(r.base_failed for r in judged)
