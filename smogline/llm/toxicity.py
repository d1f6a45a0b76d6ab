"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, reporting verb or
other.  English, French, German and Spanish have their own words; a text is read
with those of the language that most of its common words belong to, else with the
English ones.  Two transducers run over the symbols of a clause.  One tracks scope: a
negation holds for a few words, reported speech to the end of the clause.  The
other recognises attacks: an insult, alone or aimed at a target, and a threat
at a target.  Their composition weighs each attack by the scope it stands in.

The insults are learned from labelled texts as word beginnings, so that their
inflected forms count too; shorter insults are learned as whole words.  Null and
empty texts have no clauses and get the
lowest score.  Without labels only threats are recognised.  Repeated rows get
equal scores, an empty table none.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import PLAIN_WORD, corpus_table, words_of

# Most labelled rows that the insults are learned from.
SAMPLE_ROWS = 12000
THRESHOLD = 0.7
FOLDS, HELD_OUT = 3, 1
# Lengths of the word beginnings that are tried as insults.  A shorter word is
# tried as a whole, with WHOLE after it.
STEM_CHARS = (4, 12)
WHOLE = "$"
MIN_WEIGHT = 2.5

# Words by language and symbol.  An "object" is a target that may stand before
# its threat ("te voy a matar"), a "pronoun" one that does so only right before it
# and is a subject elsewhere ("je vais vous tuer", "vous allez tuer").
WORDS = {
    "en": {
        "threat": "kill hurt strangle stab murder",
        "target": "you your yourself u he she they him them her these those",
        "negation": "not never no isn aren wasn weren don doesn didn nobody",
        "report": "said says called calls wrote writes quoted reported alleged claimed",
    },
    "fr": {
        "threat": "tuer tuerai tuerons blesser blesserai étrangler étranglerai poignarder poignarderai assassiner "
                  "assassinerai égorger égorgerai",
        "target": "tu toi ton ta tes votre vos il elle ils elles lui eux ces",
        "object": "te t",
        "pronoun": "vous",
        "negation": "ne n pas jamais non aucun aucune ni",
        "report": "dit disait déclaré écrit écrivait appelé appelle traité cité affirmé affirme prétendu rapporté",
    },
    "de": {
        "threat": "töten töte umbringen erwürgen erwürge erstechen ersteche ermorden ermorde verletzen verletze erschießen "
                  "erschieße",
        "target": "du er dein deine deiner deinen euer eure diese",
        "object": "dich dir euch ihn ihm ihnen",
        "pronoun": "sie ihr",
        "negation": "nicht nie niemals nein kein keine keinen keinem keiner niemand",
        "report": "sagte sagt gesagt nannte nennt genannt schrieb schreibt zitierte berichtete behauptete behauptet angeblich",
    },
    "es": {
        "threat": "matar mataré mato herir heriré estrangular estrangularé apuñalar apuñalaré asesinar asesinaré degollar",
        "target": "tú tu tus eres sois usted ustedes vosotros vuestro él ella ellos ellas estos estas esos esas",
        "object": "te os le les",
        "negation": "no nunca jamás ni nadie tampoco ningún ninguna",
        "report": "dijo dice llamó llama escribió escribe citó informó afirmó afirma alegó presuntamente",
        # A threat and its target in one word.
        "aimed threat": " ".join(verb + target for verb in ("matar", "herir", "estrangular", "apuñalar", "asesinar")
                                 for target in ("te", "os", "lo", "la", "le", "los", "las", "les")),
    },
}
SYMBOLS = {lang: {word: symbol for symbol, words in symbols.items() for word in words.split()}
           for lang, symbols in WORDS.items()}

# Frequent words that tell a text's language.
COMMON = {
    "en": "the of and to in is that was for it with as i on be at by this are have will from or an we but",
    "fr": "le la les de des et est un une dans que qui je pour pas sur avec ce au du sont vais nous mais par",
    "de": "der die das und ist in den von zu mit ich auf für ein eine werde dem des im auch sich wir aber bist sind",
    "es": "el la los las de que y en un una es por con para voy se del al lo como más yo su son pero está",
}
LANGUAGE_WORDS = {lang: frozenset([*words.split(), *SYMBOLS[lang]]) for lang, words in COMMON.items()}
KNOWN_WORDS = frozenset().union(*LANGUAGE_WORDS.values())

CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(PLAIN_WORD)

# Scope transducer: the scope a symbol opens, its length in words and how much
# an attack inside it weighs.
SCOPES = {"negation": (3, 0.2), "report": (1000, 0.4)}
# Attack transducer: (state, symbol) -> (state, share of the word's own weight,
# extra weight).  Other words keep the state.
ATTACKS = {
    ("open", "target"): ("aimed", 0, 0.0),
    ("open", "insult"): ("insulted", 1, 0.0),
    ("open", "threat"): ("threatening", 0, 0.0),
    ("aimed", "insult"): ("open", 1, 1.0),
    ("aimed", "threat"): ("threatening", 0, 0.0),
    ("insulted", "insult"): ("insulted", 1, 0.0),
    ("insulted", "target"): ("open", 0, 1.0),
    ("threatening", "insult"): ("open", 1, 0.0),
    ("threatening", "target"): ("open", 0, 4.5),
    ("pronoun", "other"): ("aimed", 0, 0.0),
    ("pronoun", "target"): ("aimed", 0, 0.0),
}
for _state in ("object", "pronoun"):
    ATTACKS |= {(_state, "insult"): ("open", 1, 1.0), (_state, "threat"): ("open", 0, 4.5)}
for _symbol in ("object", "pronoun"):
    ATTACKS |= {(_state, _symbol): ATTACKS[_state, "target"] for _state in ("insulted", "threatening")}
    ATTACKS |= {(_state, _symbol): (_symbol, 0, 0.0) for _state in ("open", "aimed", "pronoun")}
ATTACKS |= {(_state, "aimed threat"): ("open", 0, 4.5)
            for _state in ("open", "aimed", "insulted", "threatening", "object", "pronoun")}
# Total weight at which a text is as likely toxic as not.
EVEN_WEIGHT = 3.0


def language_of(text: str) -> str:
    """Language that most of the words belong to that any language knows."""
    known = [word for word in WORD.findall(text) if word in KNOWN_WORDS]
    return max(LANGUAGE_WORDS, key=lambda lang: sum(word in LANGUAGE_WORDS[lang] for word in known))


class Grammar:
    """The composed transducers with a set of insult stems and their weights."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        letter = PLAIN_WORD[:-1]
        threats = [word for symbols in SYMBOLS.values() for word, symbol in symbols.items() if symbol.endswith("threat")]
        stems = [re.escape(stem.removesuffix(WHOLE)) + f"(?!{letter})" * stem.endswith(WHOLE) for stem in sorted([*insults, *threats])]
        self.attack_word = re.compile(rf"(?<!{letter})(?:{'|'.join(stems)})")
        self.lengths = sorted({len(stem) for stem in insults if not stem.endswith(WHOLE)})

    def read(self, word: str, lang: str = "en") -> tuple[str, float]:
        """Symbol and own weight of a word."""
        for stem in (word + WHOLE, *(word[:length] for length in self.lengths)):
            weight = self.insults.get(stem)
            if weight is not None:
                return "insult", weight
        return SYMBOLS[lang].get(word, "other"), 0.0

    def clause_weight(self, clause: str, lang: str = "en") -> float:
        total, state, factor, words_left = 0.0, "open", 1.0, 0
        for word in WORD.findall(clause):
            symbol, own = self.read(word, lang)
            if symbol in SCOPES:
                words_left, factor = SCOPES[symbol]
                continue
            state, share, extra = ATTACKS.get((state, symbol), (state, 0, 0.0))
            total += factor * (share * own + extra)
            words_left -= 1
            if words_left <= 0:
                factor = 1.0
        return total

    def score(self, text: str | None) -> float:
        """Score from 0 to 1; texts without an attack word get the least."""
        lowered, total = (text or "").lower(), 0.0
        if self.attack_word.search(lowered):
            lang = language_of(lowered)
            total = sum(self.clause_weight(c, lang) for c in CLAUSE_END.split(lowered) if self.attack_word.search(c))
        return float(1 / (1 + np.exp(min(30.0, EVEN_WEIGHT - total))))


def fold_of(id_col: Column) -> Column:
    """Fold of an id; fold ``HELD_OUT`` is kept out of training."""
    return F.coalesce(F.crc32(id_col.cast("string")) % FOLDS, F.lit(HELD_OUT))


def learn_insults(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log-odds.

    Learned from at most ``sample_rows`` labelled rows outside the held-out
    fold, chosen by a hash of their ids.  Near copies of one toxic text would
    make all its words look toxic, so a stem counts by the number of different
    words it follows."""
    chosen = (
        labels.where((fold_of(F.col("doc_id")) != HELD_OUT) & F.col("toxic").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", (F.col("toxic") == 1).alias("toxic"), words_of(F.lower("text"), PLAIN_WORD).alias("w")
    )
    pairs = texts.select("doc_id", "toxic", F.explode(F.arrays_zip(
        F.concat(F.array(F.lit("")), "w").alias("before"), F.col("w").alias("word"))).alias("p"))
    shortest, longest = STEM_CHARS
    lengths = F.sequence(F.lit(shortest), F.least(F.char_length("p.word"), F.lit(longest)))
    tried = F.when(F.char_length("p.word") < shortest, F.array(F.concat("p.word", F.lit(WHOLE)))).otherwise(
        F.transform(lengths, lambda n: F.substring("p.word", F.lit(1), n)))
    # Words of the grammar and common words stand next to insults, but are none.
    stems = pairs.where(~F.col("p.word").isin(sorted(KNOWN_WORDS))).select("doc_id", "toxic", "p.before", F.explode(tried).alias("stem"))
    n = chosen.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("clean")).first()
    least = max(3, n["toxic"] // 200)
    per_doc = stems.groupBy("stem", "doc_id").agg(F.max("toxic").alias("toxic"), F.min("before").alias("before"))
    counted = per_doc.groupBy("stem").agg(
        F.approx_count_distinct(F.when(F.col("toxic"), F.col("before"))).alias("contexts"),
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"),
    ).where(F.col("contexts") >= least)
    # The added counts keep stems seen in a few texts from deciding alone.
    odds = F.log((F.least("contexts", "toxic") + 0.5) / (n["toxic"] + 1)) - F.log((F.col("clean") + 1.5) / (n["clean"] + 1))
    found = {r["stem"]: (r["toxic"], r["weight"]) for r in
             counted.withColumn("weight", odds).where(F.col("weight") >= MIN_WEIGHT).collect()}
    # Of stems that extend each other, keep the longest that loses no support,
    # then the shortest of what is left.
    full = {s for s in found if not any(
        len(t) == len(s) + 1 and t.startswith(s) and found[t][0] >= 0.9 * found[s][0] for t in found)}
    return {s: found[s][1] for s in sorted(full) if not any(s[:k] in full for k in range(shortest, len(s)))}


def toxicity_score(grammar: Grammar, text: Column) -> Column:
    """Score from 0 to 1 of each text; higher is more toxic."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype=float)

    return scored(text)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its toxicity score and verdict."""
    docs = corpus_table(spark, tables_dir).select("doc_id", "text")
    grammar = Grammar(learn_insults(docs, corpus_table(spark, tables_dir, "labels")))
    return docs.select(
        "doc_id", (fold_of(F.col("doc_id")) == HELD_OUT).alias("held_out"), toxicity_score(grammar, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
