"""Token alignment against a plain comparison of byte ranges, on small rows made up for the test."""

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerovault.llm import token_alignment as ta


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = ["the", "Flüge", "unbelievable", " two", "  three", "\n", "\t\n ", "x1!?", "東京タワー", " ", "　 a", " ",
             "<|endoftext|>", "<s>", "é", "🙂🙃", "12345.67", "don't", "\x85 b", " "]
    made = ["".join(draw.choice(words) + draw.choice([" ", " ", ""]) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "  ", "\n", "a ▁b", "same text", "same text", "long words " * 9000, "x" * 3000, *made]


def plain(texts):
    """Expected rows, by tokenizing whole texts and comparing all byte ranges that can overlap."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, ta.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    sizes = {i: len(t) for t, i in json.loads(a.to_str())["model"]["vocab"].items()}
    b = SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECE_TOKENIZER))
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def ends(sizes):
        total, found = 0, []
        for n in sizes:
            total += n
            found.append(total)
        return found

    rows, holders = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        if b"".join(map(piece, ids_b)) != (" " + text).encode() if text else True:
            ids_a, ids_b = [], []
        end_a, end_b = ends(sizes[i] for i in ids_a), ends(len(piece(i)) for i in ids_b)
        links, j = [], 0
        for i, x in enumerate(ids_a):
            start = end_a[i - 1] if i else 0
            while j and end_b[j - 1] > start:
                j -= 1
            while end_b[j] <= start:
                j += 1
            k = j
            while k < len(ids_b) and (end_b[k - 1] if k else 0) < end_a[i]:
                links.append((x, ids_b[k]))
                k += 1
        cuts = sorted(set(end_a) & set(end_b))
        groups, i, j = [], 0, 0
        for cut in cuts:
            ni, nj = end_a.index(cut, i) + 1, end_b.index(cut, j) + 1
            groups.append(",".join(map(str, ids_a[i:ni])) + "|" + ",".join(map(str, ids_b[j:nj])))
            i, j = ni, nj
        holders.update(set(links))
        rows.append((len(ids_a), len(ids_b), groups, links))
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    return [(n_a, n_b, len(groups), len(links), sum(holders[l] == most[l[0]] for l in links), sum(holders[l] for l in links),
             ";".join(groups)) for n_a, n_b, groups, links in rows]


def test_links_and_groups_match_a_plain_comparison(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", -1) for i, t in enumerate(texts)], "doc_id int, text string, groups string, n_a int")
    expected = plain(texts)
    groups = {r.doc_id: r.groups for r in ta.align(docs.repartition(3)).collect()}
    assert [groups[i] for i in range(len(texts))] == [e[-1] for e in expected]
    found = {r[0]: tuple(r[1:]) for r in ta.weigh_links(docs.repartition(3)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest() if s else ""
    assert [found[i] for i in range(len(texts))] == [(*e[:-1], digest(e[-1])) for e in expected]


def test_an_empty_table_has_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align(empty).count() == 0 and ta.weigh_links(empty).count() == 0


def test_texts_without_tokens_alone(spark):
    found = ta.weigh_links(spark.createDataFrame([(1, None), (None, "")], "doc_id int, text string")).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_new_stretches_are_encoded_a_few_at_a_time(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = ta.TokenizerPair(os.path.join(folder, ta.BYTE_TOKENIZER), os.path.join(folder, ta.PIECE_TOKENIZER))
    sizes, encode = [], tokenizers._encode
    monkeypatch.setattr(tokenizers, "_encode", lambda texts: (sizes.append(len(texts)), encode(texts)))
    stretches = [f" {i}" for i in range(25_000)]
    assert tokenizers.numbers(stretches).tolist() == list(range(25_000))
    assert sum(sizes) == 25_000 and max(sizes) <= 10_000
    ids, begin = tokenizers.a_tokens.gather(tokenizers.numbers([" 24999", " 3"]))
    assert tokenizers.a.decode(ids[:begin[1]].tolist()) == " 24999" and tokenizers.a.decode(ids[begin[1]:].tolist()) == " 3"
