"""What the corpus queries must return, worked out row by row in plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingle_components(documents):
    """``(doc_id, set size, smallest linked id)`` of every row, comparing all pairs that share a shingle."""
    sets, holders = [], defaultdict(list)
    for k, (_, text) in enumerate(documents):
        words = SPACED.findall((text or "").translate(CAPITALS))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
        for shingle in sets[-1]:
            holders[shingle].append(k)
    group = list(range(len(documents)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for k, own in enumerate(sets):
        common = Counter(other for shingle in own for other in holders[shingle] if other < k)
        for other, n in common.items():
            if 100 * n >= 85 * (len(own) + len(sets[other]) - n):
                group[root(k)] = root(other)
    least = {}
    for k, (doc_id, _) in enumerate(documents):
        if doc_id is not None:
            least[root(k)] = min(doc_id, least.get(root(k), doc_id))
    return [(d, len(sets[k]), least.get(root(k))) for k, (d, _) in enumerate(documents)]


def archived(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    first = {}
    for page_id, payload in payloads:
        if page_id is not None and len(payload) >= 100:
            first[payload] = min(page_id, first.get(payload, page_id))
    out = []
    for page_id, payload in payloads:
        refers = first.get(payload) if page_id is not None and first.get(payload) != page_id else None
        kind = "response" if refers is None else "revisit"
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), kind, refers))
    return out


def contaminated(documents, benchmark):
    windows = defaultdict(set)
    for item, text in benchmark:
        words = LETTERED.findall((text or "").translate(CAPITALS))
        for i in range(max(1, len(words) - 9)) if words and item is not None else ():
            windows[tuple(words[i : i + 10])].add(item)
    out = []
    for doc_id, text in documents:
        words = LETTERED.findall((text or "").translate(CAPITALS))
        hit, items = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    items |= found
                    hit.update(range(i, i + size))
        names = ",".join(sorted(map(str, items)))
        out.append((doc_id, len(words), len(hit), len(items), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return out


def rule_statistics(documents):
    out = []
    for doc_id, text in documents:
        text = text or ""
        words = SPACED.findall(text)
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(triples)
        again = len({i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)})
        failed = len(words) < 50 or 100 * again > 50 * len(words)
        symbols = sum(map(text.count, "#*$%&|<>"))
        out.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), again, failed))
    return out


def without_repeats(documents, length=400):
    data = [(text or "").encode() for _, text in documents]
    times = Counter(hash(d[i : i + length]) for d in data for i in range(len(d) - length + 1))
    out = []
    for (doc_id, _), d in zip(documents, data, strict=True):
        kept, spans, gone = bytearray(), 0, 0
        for i in range(len(d)):
            if i + length <= len(d) and times[hash(d[i : i + length])] > 1:
                spans += i >= gone
                gone = i + length
            if i >= gone:
                kept.append(d[i])
        # Runs that touch without a kept byte between them are one.
        out.append((doc_id, len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
    return out


def pieces(documents, tokenizer, capacity=2048):
    out = []
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k, start in enumerate(range(0, len(ids), capacity)):
            own = ids[start : start + capacity]
            out.append((doc_id, k, start, len(own), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own))))
    return out


RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def judged(pages):
    """``(page_id, host, path, rule)``, trying every rule on every URL."""
    out = []
    for page_id, url in pages:
        _, found, rest = (url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if found else ""
        path = re.match(r"[^?#]*", rest[len(host) :])[0] if found else ""
        host = host.translate(CAPITALS)
        fits = []
        for rule in RULES:
            site, slash, start = rule.partition("/")
            if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
                fits.append(rule)
        out.append((page_id, host, path, max(fits, key=len, default=None)))
    return out


def counted(documents, tokenizer, limit=2048):
    out = []
    for doc_id, text in documents:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        out.append((doc_id, len((text or "").encode()), n, n > limit))
    return out


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proved(rows):
    """``(doc_id, leaf, subroot, root, proof, folded root, verified)`` of rows doc_id, source, lang, n_chars, text."""

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def tree(nodes):
        """The root, and for every node the siblings on each level with the node's place among them."""
        ways = [[] for _ in nodes]
        under = [[k] for k in range(len(nodes))]
        while len(nodes) > 1:
            runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
            for run in runs:
                for place, k in enumerate(run):
                    for way in under[k]:
                        ways[way].append((place, [nodes[j] for j in run if j != k]))
            nodes, under = [digest(*(nodes[k] for k in run)) for run in runs], [[w for k in run for w in under[k]] for run in runs]
        return nodes[0], ways

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in groups[name]]) for name in names]
    root, tops = tree([t[0] for t in trees])
    out = []
    for name, (subroot, ways), top in zip(names, trees, tops, strict=True):
        for row, way in zip(groups[name], ways, strict=True):
            node, text = leaf(row), row[4]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and text is not None:
                node = leaf((*row[:4], text.replace("\n", "")))
            for place, siblings in way + top:
                node = digest(*siblings[:place], node, *siblings[place:])
            proof = digest(*(s for _, siblings in way + top for s in siblings))
            out.append((row[0], leaf(row), subroot, root, proof, node, node == root))
    return out


def rearranged(documents):
    out = []
    for doc_id, text in documents:
        text = text or ""
        h = digest("1:", "" if doc_id is None else str(doc_id))
        one, two, use, order = (int(h[k : k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        form, written, cuts = "plain", text, (None, None)
        if text and not re.search("<[PSM]>", text) and use % 100 < 90:
            prefix, middle, suffix = f"<P>{text[:low]}", f"<M>{text[low:high]}", f"<S>{text[high:]}"
            form, cuts = "spm" if order % 100 < 20 else "psm", (low, high - low)
            written = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
        out.append((doc_id, len(text), form, *cuts, digest(written), digest(text)))
    return out
