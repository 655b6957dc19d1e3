"""Aligned tokens against a plain version that encodes whole texts. The texts are made up for the test."""

import hashlib
import os
from collections import Counter, defaultdict

from guildledger.llm import token_alignment
from guildledger.llm.storage import share_library
from guildledger.llm.tokenization import byte_of_symbol

TEXTS = [
    "The quick brown fox jumps over 12 lazy dogs, doesn't it?", "  two  spaces and\ttabs\n\n new lines ", " ", "", None, "x",
    "<|endoftext|> is plain </s> text <s> <0x41>", "Größe naïve 中文字符 русский 🙂🙂 ﬁ ＡＢ", "a▁b c", "a b   c 　d", "zero\u0000byte",
    "The quick brown fox jumps over 12 lazy dogs, doesn't it?", "http://example.com/a_b?c=d  --- ......... aaaa" + "a" * 300, "é é ​ x",
    "\x1c sep \x85 next\x0b", "The the THE the quick", "long words " * 3000,
]


def plain_alignment(texts, path_a, path_b):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, symbols = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b), byte_of_symbol()
    a.encode_special_tokens = True
    links, found = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            links.append([])
            found.append((0, 0, 0, ""))
            continue
        spans = []
        for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
            at, own = 0, []
            for i, part in zip(ids, parts):
                own.append((at, at + len(part), i))
                at += len(part)
            spans.append(own)
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        group = {e: ([], []) for e in ends}
        for side, own in enumerate(spans):
            k = 0
            for _, e, i in own:
                while ends[k] < e:
                    k += 1
                group[ends[k]][side].append(str(i))
        written = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in group.values())
        pairs, k = [], 0
        for s, e, i in spans[0]:
            while spans[1][k][1] <= s:
                k += 1
            m = k
            while m < len(spans[1]) and spans[1][m][0] < e:
                pairs.append((i, spans[1][m][2]))
                m += 1
        links.append(pairs)
        found.append((len(ids_a), len(ids_b), len(ends), hashlib.sha256(written.encode()).hexdigest()))
    count = Counter(p for own in links for p in set(own))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [
        (*f[:3], len(own), sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own), f[3]) for f, own in zip(found, links)
    ]


def test_matches_whole_texts(spark, monkeypatch):
    share_library(spark)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 200)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "x", 0), (3, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair int")
    got = sorted((tuple(r) for r in token_alignment.align_tokenizers(docs, *paths).collect()), key=repr)
    want = plain_alignment([t for _, t, _ in rows], *paths)
    assert got == sorted(((i, *x) for (i, _, _), x in zip(rows, want)), key=repr)
    assert token_alignment.align_tokenizers(docs.where("doc_id = 3 and text = ''"), *paths).first().n_a == 0
    assert token_alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
