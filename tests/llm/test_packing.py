"""Packed sequences rebuild every document's tokens exactly and hold little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from walletlake.llm.packing import TOKENIZER_FILE, cut_lengths, pack_documents

ODD = ["", None, "It's  don't!! we'LL 'S 12 34a", "ΑΣ ΟΔΟΣ. İstanbul é É!", "a<|endoftext|>b <|ENDOFTEXT|>", "...!? ,x, 'tis 'll.",
       "日本語　テスト x\x0by\x1cz", "word,word;Word .Word", "🙂🙂 ok🙂.", "ß ſ K Å. ﬁ", "�\x00 \x7f."]


def test_pieces_rebuild_token_ids(spark):
    rng = random.Random(2)
    made_up = [" ".join(rng.choice(["The", "the,", "house.", "Über", "x9!"]) for _ in range(rng.choice([1, 5, 130, 900, 7000]))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(ODD + made_up)] + [(None, "no id"), (3, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    whole = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t in rows)
    pieces = pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] * 4 == len(p["ids"]) and p["length"] > 0
        by_doc[p["doc_id"], p["doc_tokens"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    built = []
    for (_, total), parts in by_doc.items():
        ids = [i for _, part in sorted(parts) for i in part]
        assert len(ids) == total
        built.append(ids)
    assert sorted(built) == whole
    padding = 0
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
        padding += 0 if at & (at - 1) == 0 else 2048 - at
    assert padding < 0.03 * sum(map(len, whole))
    assert pack_documents(docs.limit(0)).count() == 0


def test_cut_lengths_cover_the_document():
    for n in range(1, 5000, 7):
        lengths = cut_lengths(n, 2048, 128)
        assert sum(lengths) == n and all(x == 2048 or x & (x - 1) == 0 or x < 128 for x in lengths)
