"""Lexicon-and-rules headline sentiment as a Spark job.

The rules follow the published valence-aware method of Hutto and Gilbert
(ICWSM 2014): each word's lexicon valence is amplified by an ALL-CAPS word in
mixed-case text, shifted by up to three preceding booster words (with decay),
flipped by a negation within three words, weighted around a contrastive
"but", summed, amplified by exclamation and question marks, and normalised
to [-1, 1] with s / sqrt(s^2 + 15).  A headline with no lexicon word scores 0.

Distinct texts are scored once: tokens are exploded, looked up in the
lexicon with a join (adaptive execution broadcasts a small lexicon), and the
rules are column expressions over a per-text window; the per-text sum is
joined back to the rows.  Nothing runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Rule constants of the method.
BOOST = 0.293          # booster word increment
CAPS_BOOST = 0.733     # ALL-CAPS word increment in mixed-case text
NEGATION = -0.74       # negation scalar
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
QUESTION, MAX_QUESTIONS, MANY_QUESTIONS = 0.18, 3, 0.96
ALPHA = 15.0
DECAY = {1: 1.0, 2: 0.95, 3: 0.9}   # weight of a booster 1, 2 or 3 words back

# Words that raise the intensity of the word they precede.
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly",
    "deeply", "enormously", "entirely", "especially", "exceptionally", "extremely",
    "fabulously", "fully", "greatly", "highly", "hugely", "incredibly", "intensely",
    "majorly", "more", "most", "particularly", "purely", "quite", "really",
    "remarkably", "so", "substantially", "thoroughly", "totally", "tremendously",
    "unbelievably", "unusually", "utterly", "very",
]
# Words that lower the intensity of the word they precede.
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "kinda", "less", "little", "marginally",
    "occasionally", "partly", "scarcely", "slightly", "somewhat", "sorta",
]
# Words that negate the sentiment of a word up to three places after them, beside
# contractions of "not" with or without their apostrophe.
NEGATIONS = ["cannot", "neither", "never", "no", "nobody", "none", "nor", "not", "nothing", "without"]
CONTRACTION = "n['\u2019]t$|^(ai|are|ca|could|did|does|do|had|has|have|is|must|need|should|was|were|wo|would)nt$"


def _sign(c: Column) -> Column:
    return F.when(c > 0, 1.0).when(c < 0, -1.0).otherwise(0.0)


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def text_scores(texts: DataFrame, lexicon: DataFrame, text_col: str = "headline") -> DataFrame:
    """Compound score per distinct text: (text_col, compound double)."""
    t = F.col(text_col)
    raw = texts.select(text_col).where(t.isNotNull()).distinct().select(
        text_col, F.posexplode(F.split(F.trim(t), r"\s+")).alias("pos", "raw"))
    stripped = F.regexp_replace("raw", r"^\p{Punct}+|\p{Punct}+$", "")
    toks = (raw.withColumn("tok", F.when(F.length(stripped) <= 2, F.col("raw")).otherwise(stripped))
            .where(F.length("tok") > 1)
            .withColumn("lw", F.lower("tok")))
    lex = lexicon.select(F.lower("token").alias("lw"), F.col("valence").alias("lex_valence"))
    toks = toks.join(lex, "lw", "left")
    whole = Window.partitionBy(text_col)
    ordered = Window.partitionBy(text_col).orderBy("pos")
    is_caps = (F.col("tok") == F.upper("tok")) & (F.col("tok") != F.lower("tok"))
    toks = toks.select(
        "*",
        is_caps.alias("caps"),
        F.sum(is_caps.cast("int")).over(whole).alias("_ncaps"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.min(F.when(F.col("lw") == "but", F.col("pos"))).over(whole).alias("_but"),
        *[F.lag("lw", k).over(ordered).alias(f"_p{k}") for k in (1, 2, 3)],
        *[F.lag("tok", k).over(ordered).alias(f"_t{k}") for k in (1, 2, 3)],
        *[F.lag(F.col("lex_valence").isNotNull(), k).over(ordered).alias(f"_l{k}") for k in (1, 2, 3)])
    cap_diff = (F.col("_ncaps") > 0) & (F.col("_ncaps") < F.col("_n"))
    is_booster = F.col("lw").isin(BOOSTERS_UP + BOOSTERS_DOWN)
    base = F.when(is_booster, F.lit(0.0)).otherwise(F.coalesce(F.col("lex_valence"), F.lit(0.0)))
    toks = toks.withColumn("_cd", cap_diff).withColumn("_v0", base)
    v = F.col("_v0")
    toks = toks.withColumn("_v0", F.when(F.col("caps") & F.col("_cd") & (v != 0),
                                         v + _sign(v) * CAPS_BOOST).otherwise(v))
    # Each step is its own column so the expression tree stays linear in size.
    for k in (1, 2, 3):
        v = F.col(f"_v{k - 1}")
        prev, prev_tok = F.col(f"_p{k}"), F.col(f"_t{k}")
        prev_caps = (prev_tok == F.upper(prev_tok)) & (prev_tok != F.lower(prev_tok))
        scalar = (F.when(prev.isin(BOOSTERS_UP), BOOST).when(prev.isin(BOOSTERS_DOWN), -BOOST)
                  .otherwise(0.0))
        toks = toks.withColumn(f"_s{k}", F.when((scalar != 0) & prev_caps & F.col("_cd"),
                                                scalar + _sign(scalar) * CAPS_BOOST).otherwise(scalar))
        sc = F.when(v < 0, -F.col(f"_s{k}")).otherwise(F.col(f"_s{k}")) * DECAY[k]
        eligible = prev.isNotNull() & ~F.coalesce(F.col(f"_l{k}"), F.lit(False)) & (v != 0)
        toks = toks.withColumn(f"_v{k}", F.when(eligible, v + sc).otherwise(v))
    negated = F.lit(False)
    for k in (1, 2, 3):
        negated = negated | F.coalesce(F.col(f"_p{k}").isin(NEGATIONS) | F.col(f"_p{k}").rlike(CONTRACTION), F.lit(False))
    toks = toks.withColumn("_vn", F.when(negated, F.col("_v3") * NEGATION).otherwise(F.col("_v3")))
    v = F.col("_vn")
    v = (F.when(F.col("_but").isNull(), v)
         .when(F.col("pos") < F.col("_but"), v * BUT_BEFORE)
         .when(F.col("pos") > F.col("_but"), v * BUT_AFTER).otherwise(v))
    sums = toks.groupBy(text_col).agg(F.sum(v).alias("_s"))
    excl = F.least(_count_char(t, "!"), F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION
    qcount = _count_char(t, "?")
    quest = (F.when(qcount > MAX_QUESTIONS, MANY_QUESTIONS)
             .when(qcount > 1, qcount * QUESTION).otherwise(0.0))
    amp = excl + quest
    s = F.col("_s")
    s = F.when(s > 0, s + amp).when(s < 0, s - amp).otherwise(s)
    compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + ALPHA)))
    return sums.select(text_col, compound.alias("compound"))


def score_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "headline",
                    out_col: str = "sentiment_score") -> DataFrame:
    """Add ``out_col``: the compound score of ``text_col`` rounded to 4 places,
    as decimal(5,4); texts without lexicon words (or empty) score 0."""
    scores = text_scores(df, lexicon, text_col)
    joined = df.join(scores, text_col, "left")
    score = F.round(F.coalesce(F.col("compound"), F.lit(0.0)), 4)
    return joined.withColumn(out_col, score.cast(DecimalType(5, 4))).drop("compound")
