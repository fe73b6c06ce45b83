"""Toxicity by a learned lexicon, matched with up to one typing error and weighed by context.

1. `learn_lexicon` finds whole words, and stems with many endings, that occur in toxic
   labelled texts and hardly ever in clean ones.
2. `Automaton` intersects the lexicon's trie with the Levenshtein automaton of one edit:
   each state is the set of trie nodes reachable with the errors made so far. The states are
   numbered and tabled, so all words of a batch step through the table together.
3. Every match is weighed by the words around it: between quotation marks it counts less,
   as reported speech, than in running text.
4. A logistic curve fitted on the labelled texts turns the sums into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import flat
from tessera.llm.frames import map_batches, narrow
from tessera.llm.quality import logistic
from tessera.session import materialize

SAMPLE_ROWS = 20_000
FUZZY_LENGTH = 5
WINDOW = 8
QUOTED_WEIGHT = 0.25
QUOTES = np.array([ord(c) for c in "\"“”„«»"], np.uint32)

FUZZY, EXACT = 1, 2


class Automaton:
    """A table of states over characters that accepts lexicon words with one edit at most."""

    def __init__(self, terms: list[str], stems: list[str]):
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        stem_ends: dict[int, int] = {}
        for word, is_stem in [(t, False) for t in terms] + [(s, True) for s in stems]:
            node = 0
            for c in word:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            if is_stem:
                stem_ends[node] = len(word)
            else:
                ends[node] = len(word)
        self.letters = sorted({c for edges in children for c in edges})
        done, nearly = -1, -2  # a stem was read, or a misspelled one; any ending may follow

        def close(items: dict[int, int]) -> frozenset[tuple[int, int]]:
            """Add the nodes reached by skipping a lexicon letter; keep the fewest errors of each."""
            best = dict(items)
            for node, errors in items.items():
                if node >= 0 and errors == 0:
                    for child in children[node].values():
                        best[child] = min(best.get(child, 9), 1)
            if any(node in stem_ends and errors == 0 for node, errors in best.items()) or done in best:
                return frozenset({(done, 0)})
            return frozenset(best.items())

        def step(state: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
            after: dict[int, int] = {}
            for node, errors in state:
                if node == done:
                    return state
                if node == nearly:
                    after[nearly] = 1
                    continue
                for c, child in children[node].items():
                    cost = errors + (c != letter)
                    if cost <= 1:
                        after[child] = min(after.get(child, 9), cost)
                    # Its last letter must be right, or all words with the beginning before it would do.
                    if errors == 1 and c == letter and stem_ends.get(child, 0) >= FUZZY_LENGTH:
                        after[nearly] = 1
                if errors == 0:
                    after[node] = min(after.get(node, 9), 1)
            return close(after)

        def verdict(state: frozenset[tuple[int, int]]) -> int:
            best = 0
            for node, errors in state:
                if node == done or node in ends and errors == 0:
                    best = EXACT
                elif node == nearly or node in ends and ends[node] >= FUZZY_LENGTH:
                    best = max(best, FUZZY)
            return best

        empty, start = frozenset(), close({0: 0})
        number = {empty: 0, start: 1}
        rows, queue = [[0] * (len(self.letters) + 1)], [start]
        for state in queue:
            row = []
            for letter in [*self.letters, ""]:
                after = step(state, letter)
                if after not in number:
                    number[after] = len(number)
                    queue.append(after)
                row.append(number[after])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        self.accepts = np.array([verdict(s) for s in number], np.int8)

    def match(self, points: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """0, FUZZY or EXACT for each word, given as a span of lower-case characters."""
        codes = np.array([ord(c) for c in self.letters], np.uint32)
        at = np.searchsorted(codes, points)
        known = at < len(codes)
        known[known] = codes[at[known]] == points[known]
        symbol = np.where(known, at, len(codes)).astype(np.int16)
        out = np.zeros(len(starts), np.int8)
        word, place = np.arange(len(starts)), starts.copy()
        state = np.ones(len(starts), np.int32)
        while len(word):
            over = place >= stops[word]
            out[word[over]] = self.accepts[state[over]]
            going = ~over & (state > 0)
            word, place, state = word[going], place[going], state[going]
            state = self.table[state, symbol[place]]
            place = place + 1
        return out


@dataclass(frozen=True)
class ToxicityModel:
    automaton: Automaton
    slopes: np.ndarray
    offset: float


def learn_lexicon(labelled: DataFrame, share: float = 0.005, most_clean: float = 0.02) -> tuple[list[str], list[str]]:
    """Whole words and stems typical of toxic texts, from (text, label) rows.

    A term must occur in ``share`` of the toxic texts (three at least), and at most
    ``most_clean`` of the texts with it may be clean. A stem is a beginning of four to
    eight letters with at least four endings, none of which makes up most of its uses.
    Equal texts count once. The collected terms are at most 1 / ``share`` times the words
    of a toxic text.
    """
    texts = labelled.where("text is not null").groupBy(F.sha2("text", 256)).agg(
        F.first("text").alias("text"), F.max("label").alias("label"))
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]*[\x20\x09-\x0D]+[^\p{L}\p{N}]*"))).alias("word")
    uses = materialize(texts.select(F.xxhash64("text").alias("id"), "label", word).where("word != ''"))
    counts = uses.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    begun = (
        counts.select(F.explode(F.sequence(F.lit(4), F.lit(8))).alias("k"), "word", "toxic", "n")
        .where("length(word) >= k").groupBy(F.expr("left(word, k)").alias("word"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), F.count("*").alias("endings"),
             F.max("toxic").alias("largest"))
        .where("endings >= 4 and largest < 0.6 * toxic")
    )
    least = max(3, share * uses.where("label = 1").select("id").distinct().count())
    typical = (F.col("toxic") >= least) & (F.col("n") - F.col("toxic") <= most_clean * F.col("n"))
    stems = {r["word"]: r["toxic"] for r in begun.where(typical).select("word", "toxic").toLocalIterator()}
    chosen = []
    for stem in stems:
        if stem[:-1] in stems:
            continue
        # Lengthen the stem as long as nearly all of its uses go on in the same way.
        while longer := [s for s in stems if len(s) == len(stem) + 1 and s.startswith(stem) and stems[s] >= 0.95 * stems[stem]]:
            stem = longer[0]
        chosen.append(stem)
    terms = [r["word"] for r in counts.where(typical & (F.length("word") >= 3)).select("word").toLocalIterator()]
    if not terms and not chosen:
        return [], []
    # Near copies of one toxic text share all its words. So take terms by how many toxic texts
    # they explain, and only those that explain some which the terms before them don't, or whose
    # texts are no other term's.
    of = {t: next((s for s in chosen if t.startswith(s)), t) for t in terms}
    met = F.col("word").isin(terms)
    for stem in chosen:
        met |= F.col("word").startswith(stem)
    present = (
        uses.where("label = 1").where(met)
        .groupBy("id").agg(F.collect_set("word").alias("words")).select("words").toLocalIterator()
    )

    def entry_of(w: str) -> str:
        return of.get(w) or next(s for s in chosen if w.startswith(s))

    texts_of: dict[str, set[int]] = {}
    for i, row in enumerate(present):
        for w in row["words"]:
            texts_of.setdefault(entry_of(w), set()).add(i)
    explained: set[int] = set()
    lexicon = []
    for term in sorted(texts_of, key=lambda t: (-len(texts_of[t]), t)):
        own = texts_of[term]
        alone = len(own) >= 4 * least and all(2 * len(own & other) < len(own | other) for t, other in texts_of.items() if t != term)
        if alone or len(own - explained) >= 2:
            lexicon.append(term)
            explained |= own
    # Words that begin with a stem stay terms, too, so that they are found with an error anywhere.
    words = {t for t in terms if of[t] in lexicon}
    return sorted(words | set(lexicon) - set(chosen)), sorted(set(lexicon) & set(chosen))


def context_sums(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text: the weighed sums of exact and of misspelled matches."""
    points, edges = flat.code_points(data, offsets)
    space = np.zeros(len(points), bool)
    low = points < 128
    space[low] = flat.IS_SPACE[points[low]]
    starts, stops, first = flat.runs(~space, edges)
    # A word's outer punctuation isn't part of it.
    core = np.flatnonzero(flat.is_letter(points) | ((points >= 48) & (points <= 57)))
    a, b = np.searchsorted(core, starts), np.searchsorted(core, stops)
    full = np.flatnonzero(b > a)
    found = np.zeros(len(starts), np.int8)
    if len(full):
        found[full] = automaton.match(flat.lower(points), core[a[full]], core[b[full] - 1] + 1)
    out = np.zeros((len(offsets) - 1, 2))
    hit = np.flatnonzero(found)
    if not len(hit):
        return out
    text = np.searchsorted(first, hit, "right") - 1
    marks = np.flatnonzero(np.isin(points, QUOTES))
    before = np.searchsorted(marks, starts[np.maximum(hit - WINDOW, first[text])])
    here, after = np.searchsorted(marks, core[a[hit]]), np.searchsorted(marks, core[b[hit] - 1] + 1)
    beyond = np.searchsorted(marks, stops[np.minimum(hit + WINDOW, first[text + 1] - 1)])
    weight = np.where((here > before) & (beyond > after), QUOTED_WEIGHT, 1.0)
    for column, kind in enumerate((EXACT, FUZZY)):
        out[:, column] = np.bincount(text, weight * (found[hit] == kind), len(out))
    return np.log1p(out)


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn lexicon and curve from a bounded sample of (key, text, label) rows; 1 is toxic."""
    terms, stems = learn_lexicon(labelled)
    automaton = Automaton(terms, stems)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for a, b, data, offsets in flat.slices(batch.column("text")):
            sums = context_sums(automaton, data, offsets)
            yield {"label": batch.column("label")[a:b], "exact": sums[:, 0], "fuzzy": sums[:, 1]}

    rows = map_batches(labelled.select("text", "label"), run, "label int, exact double, fuzzy double").toArrow()
    y = rows["label"].to_numpy().astype(float)
    if len(np.unique(y)) < 2:
        return ToxicityModel(automaton, np.zeros(2), 50.0 if y.any() else -50.0)
    slopes, offset = logistic(np.column_stack((rows["exact"].to_numpy(), rows["fuzzy"].to_numpy())), y)
    return ToxicityModel(automaton, np.maximum(slopes, 0), offset)


def score(df: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id",
          threshold: float = 0.3) -> DataFrame:
    """Probability that each text is toxic, and whether it reaches the threshold.

    Columns: the key, score, predicted (0 or 1). Null and empty texts hold no lexicon word
    and get the same low score as any such text; repeated rows each get their row.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        own = shared.value
        for a, b, data, offsets in flat.slices(batch.column(text)):
            raw = context_sums(own.automaton, data, offsets) @ own.slopes + own.offset
            score = 1 / (1 + np.exp(-np.clip(raw, -50, 50)))
            yield {key: batch.column(key)[a:b], "score": score, "predicted": score >= threshold}

    kind = df.schema[key].dataType.simpleString()
    return map_batches(narrow(df, key, text), run, f"`{key}` {kind}, score double, predicted int")
