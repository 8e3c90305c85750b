"""Packing and token counts against the tokenizer applied to whole texts."""

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing, tokencount, tokens

TEXTS = ["", " \n", "One two  THREE's\tfour five", "a<|endoftext|>b it's 12 345 ́x \x1c\x1d y", "Σίσυφος ΣΑΣ İx", "a\u00a0b\u2003c\x85d\u3000e\u200bf\u1680g\u2028h", "word " * 6000, "x" * 9000,
         "École été, naïve!! ### ça\r\nva?", None, "One two  THREE's\tfour"]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_round_trip(spark, documents, whole):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["alpha", "béta", "gamma7", "delta"], k=rng.choice([3, 40, 700, 1500, 2500]))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (3, texts[3]), (None, "no id")]
    got = packing.pack_documents(documents(rows), with_ids=True).collect()
    want = collections.Counter((i, tuple(whole(t) + [0])) for i, t in rows)
    by_doc = collections.defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) <= 2048 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id].append(r)
    for (i, ids), n in want.items():
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert len(own) == n * math.ceil(len(ids) / 2048)
        if n == 1:
            assert tuple(x for r in own for x in r.ids) == ids and all(r.start == 2048 * r.piece for r in own)
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    # no plan does with fewer than all tokens need, nor than there are pieces over half a sequence
    assert len(sequences) <= 1.02 * max(math.ceil(sum(r.length for r in got) / 2048), sum(r.length > 1024 for r in got)) + 1
    assert packing.pack_documents(documents([])).count() == 0


def test_completion_finds_the_fullest_sequence():
    rng = random.Random(3)
    for _ in range(40):
        lengths = [rng.randrange(1, 40) for _ in range(9)]
        room = rng.randrange(20, 120)
        counts = np.bincount(lengths, minlength=200)
        fullest = max(s for k in range(1 << 9) if (s := sum(x for i, x in enumerate(lengths) if k >> i & 1)) <= room)
        filling = packing.complete(counts, room, tries=10 ** 6)
        assert sum(filling) == fullest and not collections.Counter(filling) - collections.Counter(lengths)


def test_counts_follow_edits(spark, whole):
    rng = random.Random(5)
    texts = TEXTS + ["\n".join("ab cde fghij klm"[:rng.randrange(1, 16)] for _ in range(900)) for _ in range(20)]
    rows = []
    for i, text in enumerate(texts):
        size = len(text or "")
        rows.append((i, text, [(rng.randrange(-2, size + 3), rng.choice([0, 1, 30, 2000]), rng.choice(["", None, "x", " new words ", "glued" * 200, "a b " * 900]))
                               for _ in range(rng.randrange(0, 5))] or None, "mine"))
    table = spark.createDataFrame(rows, f"doc_id bigint, text string, edits {tokencount.EDITS}, tree string").repartition(3)
    got = tokencount.recount(tokencount.token_trees(table)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r.doc_id][1] or ""
        assert r.tokens_before == len(whole(text))
        for start, removed, inserted in rows[r.doc_id][2] or []:
            start = min(max(start, 0), len(text))
            text = text[:start] + (inserted or "") + text[start + removed:]
        assert r.text == text and r.tokens == len(whole(text)) and sum(r.tree.lengths) == len(text)
    assert tokencount.recount(tokencount.token_trees(table.limit(0))).count() == 0


def test_words_give_the_ids_of_the_whole(whole):
    words = tokens.WordEncoder(tokens.read_tokenizer())
    for ids, text in zip(words.encode([t or "" for t in TEXTS]), TEXTS):
        assert ids.tolist() == whole(text)
