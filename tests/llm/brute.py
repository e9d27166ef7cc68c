"""The results of the text operators, computed the plain way on a list of rows."""

import re
from collections import Counter

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def quality_counts(text):
    """(words, word characters, symbols, repeated lines, words in repeated runs of 8)"""
    text = text or ""
    words = SPACE_WORDS.findall(text)
    lines = [line for line in text.split("\n") if SPACE_WORDS.search(line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    number = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if number[run] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def shingle_set(text, n):
    words = SPACE_WORDS.findall((text or "").translate(LOWER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))


def components(rows, n, percent):
    """{id: (set size, component)} of (id, text) rows, by comparing all pairs that
    share an n-gram."""
    sets = [(i, shingle_set(text, n)) for i, text in rows]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for at, (i, own) in enumerate(sets):
        shared = Counter(other for gram in own for other in holders.get(gram, ()))
        for other, common in shared.items():
            if 100 * common >= percent * (len(own) + len(sets[other][1]) - common):
                a, b = sorted((root(i), root(sets[other][0])))
                parent[b] = a
        for gram in own:
            holders.setdefault(gram, []).append(at)
    return {i: (len(own), root(i)) for i, own in sets}


def benchmark_hits(text, items, window=10):
    """(words, words inside an occurring window, ids of the items) for one text."""
    words = WORDS.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, content in items:
        own = WORDS.findall((content or "").translate(LOWER))
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at] == own[i] and words[at:at + size] == own[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(map(str, found))


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (2 if k % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_spans(text):
    """(start, kind, end) by start, then kind in the order e-mail, IP, card, phone."""
    found = []
    for match in EMAIL.finditer(text):
        found.append((match.start(), 0, match.end()))
    for match in IP.finditer(text):
        if all(int(part) <= 255 for part in match.group().split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match.group())
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return [(start, ("email", "ip", "card", "phone")[kind], end) for start, kind, end in sorted(found)]


PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl",
           ("all", "rights", "reserved"): "reserved"}


def phrase_places(text):
    words = WORDS.findall((text or "").translate(LOWER))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items()
                              for i in range(len(words)) if tuple(words[i:i + len(phrase)]) == phrase)


def water_level(sizes, amount=1.5, most=2.0):
    """Targets by source: weights 3, 1, 2 in turn, excess shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    low, high, total = 0.0, 1e18, amount * sum(sizes.values())
    for _ in range(300):
        level = (low + high) / 2
        if sum(min(level * weight[s], most * sizes[s]) for s in sizes) < total:
            low = level
        else:
            high = level
    return {s: min(high * weight[s], most * sizes[s]) for s in sizes}


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind, of matches that are long enough."""
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m.group(1)) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def hard_negatives(rows, every):
    """(anchor, positive, rank, negative, their scores) by comparing all pairs."""
    import math
    good = {i: ([math.floor(256 * float(c)) for c in v], label) for i, (v, label) in rows
            if label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)}
    out = []
    for anchor, (x, label) in good.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, (y, _) in good.items() if i != anchor)
        for p, positive in [(-s, i) for s, i in scores if good[i][1] == label][:5]:
            fits = [(-s, i) for s, i in scores if good[i][1] != label and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)
