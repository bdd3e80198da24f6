"""Plain-Python decoders used as brute-force versions in tests (one prompt at a time)."""

from __future__ import annotations

import math
import re
from collections import defaultdict

BOS, EOS = "<bos>", "<eos>"


def words(body):
    return re.findall("[a-z]+", body.lower()) if body else []


def model_of(rows):
    model = defaultdict(list)
    for context, token, prob in rows:
        model[context].append((token, prob))
    return model


def greedy(tokens, model, max_length=50, penalty=None):
    toks, lp = list(tokens), 0.0
    while len(toks) < max_length:
        succ = model.get(toks[-1])
        if not succ:
            break

        def score(tp):
            s = math.log(tp[1])
            if penalty is not None and tp[0] in toks:
                s *= penalty
            return (-s, tp[0])

        tok, p = min(succ, key=score)
        lp += math.log(p)
        if tok == EOS:
            break
        toks.append(tok)
    return toks, lp


def _banned(toks, n):
    if n != 2:
        raise NotImplementedError
    last = toks[-1]
    return {toks[i + 1] for i in range(len(toks) - 1) if toks[i] == last}


def beam(tokens, model, num_beams=5, max_length=50, no_repeat=0):
    beams = [(list(tokens), 0.0, len(tokens) >= max_length)]
    while not all(e for _, _, e in beams):
        pool = []
        for toks, lp, ended in beams:
            if ended:
                pool.append((toks, lp, True))
                continue
            banned = _banned(toks, no_repeat) if no_repeat else set()
            allowed = [(t, p) for t, p in model.get(toks[-1], []) if t not in banned]
            if not allowed:
                pool.append((toks, lp, True))
                continue
            for t, p in allowed:
                if t == EOS:
                    pool.append((toks, lp + math.log(p), True))
                else:
                    grown = toks + [t]
                    pool.append((grown, lp + math.log(p), len(grown) >= max_length))
        pool.sort(key=lambda h: (-h[1], h[0]))
        beams = pool[:num_beams]
    return [(t, lp) for t, lp, _ in beams]


def score(tokens, model):
    seq = [BOS] + list(tokens)
    probs = {(c, t): p for c, succ in model.items() for t, p in succ}
    total = 0.0
    for a, b in zip(seq, seq[1:]):
        p = probs.get((a, b))
        if p is None:
            return None
        total += math.log(p)
    return total
