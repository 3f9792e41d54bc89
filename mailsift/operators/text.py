"""Text features of messages, all as JVM-side column expressions.

Language resources (stop words, spam terms, lemmas, suffix rules, the
sentiment lexicon) are tables of any size supplied by the caller. Texts are
taken apart into words or short character runs, joined with the resource and
put together again by message; Spark broadcasts a resource that is small.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.addresses import sender_domain
from mailsift.functions.dates import bind
from mailsift.functions.repeats import immediate_repeat_flags
from mailsift.session import cut_lineage

# Characters of the runs by which spam terms are looked up.
TERM_RUN = 3

# Top-level domains treated as suspicious by the pattern signals.
SUSPICIOUS_TLDS = ["tk", "ml", "ga", "cf", "xyz", "top", "click", "loan", "win", "gq"]


def count_of(col: Column, pattern: str) -> Column:
    """Number of non-overlapping matches of ``pattern`` (0 for null text)."""
    return F.coalesce(F.regexp_count(col, F.lit(pattern)), F.lit(0)).cast("int")


def word_count(col: Column) -> Column:
    """Pieces of the text separated by white space."""
    return count_of(col, r"(?U)\S+")


def text_meta_features(m: DataFrame, keep=()) -> DataFrame:
    """Sender domain, URL counts, lengths and character counts of the raw text, after the columns to ``keep`` of the messages."""
    t = F.col("full_text")
    length = F.length(t)
    words = word_count(t)
    counts = {
        "exclaim_count": r"!",
        "question_count": r"\?",
        "dollar_count": r"\$",
        "percent_count": r"%",
        "star_count": r"\*",
    }
    cols = [
        F.col("email_id"),
        *keep,
        sender_domain(F.col("sender")).alias("sender_domain"),
        F.col("urls").cast("int").alias("urls"),
        (F.col("urls") > 0).cast("int").alias("has_url"),
        F.log1p(F.col("urls").cast("double")).alias("urls_log"),
        F.length("subject").alias("subject_length"),
        F.length("body").alias("body_length"),
        length.alias("text_length"),
        words.alias("word_count"),
        count_of(t, "[A-Z]").alias("upper_count"),
        count_of(t, "[0-9]").alias("digit_count"),
    ]
    cols += [count_of(t, p).alias(k) for k, p in counts.items()]
    special = sum((count_of(t, p) for p in counts.values()), F.lit(0))
    cols += [
        special.cast("int").alias("special_total"),
        (count_of(t, "[A-Z]") / (length + 1)).alias("upper_ratio"),
        (count_of(t, "[0-9]") / (length + 1)).alias("digit_ratio"),
        F.when(words > 0, length / words).otherwise(F.lit(0.0)).alias("avg_word_length"),
    ]
    return m.select(*cols)


TEXT_META_NUMERIC = [
    "urls",
    "has_url",
    "urls_log",
    "subject_length",
    "body_length",
    "text_length",
    "word_count",
    "upper_count",
    "digit_count",
    "exclaim_count",
    "question_count",
    "dollar_count",
    "percent_count",
    "star_count",
    "special_total",
    "upper_ratio",
    "digit_ratio",
    "avg_word_length",
]


def text_style_features(m: DataFrame, fields=("subject", "body")) -> DataFrame:
    """Unicode-aware capital and digit ratios, token length, words and punctuation per field."""
    cols = [F.col("email_id")]
    for f in fields:
        c = F.coalesce(F.col(f), F.lit(""))
        letters = count_of(c, r"\p{L}")
        chars = F.length(c)
        words = word_count(c)
        cols += [
            F.when(letters > 0, count_of(c, r"\p{Lu}") / letters).otherwise(F.lit(0.0)).alias(f"{f}_upper_ratio"),
            F.when(chars > 0, count_of(c, r"\p{Nd}") / chars).otherwise(F.lit(0.0)).alias(f"{f}_digit_ratio"),
            words.alias(f"{f}_words"),
            F.when(words > 0, count_of(c, r"(?U)\S") / words).otherwise(F.lit(0.0)).alias(f"{f}_mean_token_length"),
            count_of(c, r"\p{P}").alias(f"{f}_punct"),
            count_of(c, r"(?U)[^A-Za-z0-9\s]").alias(f"{f}_special"),
        ]
    return m.select(*cols)


def _repeat_flag(col: Column) -> Column:
    """Arrow-batched 0/1 immediate-repeat flag of a string column."""
    def flags(texts: pd.Series) -> pd.Series:
        return immediate_repeat_flags(texts)

    return F.pandas_udf(flags, "int")(col)


def spam_pattern_signals(m: DataFrame, text: str = "full_text") -> DataFrame:
    """Regex signals of spam style in the raw text.

    The repeated-substring flag (a unit of 10 or more characters, without a
    line break, followed immediately by itself) has no bound on the unit
    length; it runs as a vectorised helper on Arrow batches because a
    back-referencing regular expression backtracks badly on long texts.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    length = F.length(t)
    caps_runs = F.regexp_extract_all(t, F.lit("([A-Z]+)"), 1)
    tld = "(?i)\\.(" + "|".join(SUSPICIOUS_TLDS) + ")"
    urls = count_of(t, r"https?://\S+")
    return m.select(
        "email_id",
        (count_of(t, r"(?U)\p{Lu}") / (length + 1)).alias("uppercase_ratio"),
        t.rlike(r"\b[A-Z]{3,}\b").cast("int").alias("has_all_caps_words"),
        F.coalesce(F.array_max(F.transform(caps_runs, lambda s: F.length(s))), F.lit(0)).alias("consecutive_caps"),
        urls.alias("num_urls"),
        (urls > 0).cast("int").alias("has_url"),
        t.rlike(tld).cast("int").alias("has_suspicious_domain"),
        count_of(t, "!").alias("exclamation_count"),
        count_of(t, r"\?").alias("question_count"),
        count_of(t, r"\$").alias("dollar_count"),
        count_of(t, "%").alias("percent_count"),
        (count_of(t, r"(?U)[^\p{L}\p{N}\s]") / (length + 1)).alias("special_char_ratio"),
        (count_of(t, r"\p{Nd}") / (length + 1)).alias("digit_ratio"),
        t.rlike(r"\d{3}[-.]?\d{3}[-.]?\d{4}").cast("int").alias("has_phone_number"),
        t.rlike(r"(?i)\$\d+|\d+\s?(dollars|euros|usd)").cast("int").alias("has_money_amount"),
        (count_of(t, "\n") / (length + 1)).alias("line_break_ratio"),
        t.rlike("<[^>]+>").cast("int").alias("has_html"),
        count_of(t, "<[^>]+>").alias("html_tag_count"),
        _repeat_flag(t).alias("has_repetition"),
    )


def _runs(text: Column, length: int) -> Column:
    """All overlapping runs of ``length`` characters."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


def terms_by_run(spam_terms: DataFrame) -> DataFrame:
    """Each distinct lower-cased term with its run of ``TERM_RUN`` characters that fewest terms share.

    A shorter term is its own run. Null and empty terms are left out.
    """
    terms = spam_terms.select(F.lower("term").alias("term")).filter(F.col("term") != "").distinct()
    runs = F.when(F.length("term") < TERM_RUN, F.array("term")).otherwise(F.array_distinct(_runs(F.col("term"), TERM_RUN)))
    shared = F.count(F.lit(1)).over(Window.partitionBy("run"))
    filed = terms.select("term", F.explode(runs).alias("run")).withColumn("shared", shared)
    return filed.groupBy("term").agg(F.min_by("run", F.struct("shared", "run")).alias("run"))


def keyword_counts(m: DataFrame, spam_terms: DataFrame) -> DataFrame:
    """``(email_id, keyword_count)``: distinct terms occurring as substrings of the lower-cased text.

    Terms whose run occurs in a message are its candidates; only those are searched for in the text.
    """
    terms = terms_by_run(spam_terms)
    low = F.lower(F.coalesce(F.col("full_text"), F.lit("")))
    lengths = sorted(r[0] for r in terms.select(F.length("run")).distinct().collect())
    runs = F.concat(F.array().cast("array<string>"), *[_runs(low, n) for n in lengths])
    candidates = (
        m.select("email_id", F.explode(F.array_distinct(runs)).alias("run"))
        .join(terms, "run")
        .groupBy("email_id")
        .agg(F.collect_list("term").alias("terms"))
    )
    found = F.filter("terms", lambda term: F.contains(F.col("low"), term))
    return (
        m.select("email_id", low.alias("low"))
        .join(candidates, "email_id", "left")
        .select("email_id", F.when(F.col("terms").isNull(), 0).otherwise(F.size(found)).alias("keyword_count"))
    )


def keyword_hits(m: DataFrame, spam_terms: DataFrame) -> DataFrame:
    """Distinct spam terms found in the lower-cased text, and a flag."""
    has_keyword = (F.col("keyword_count") > 0).cast("int")
    return keyword_counts(m, spam_terms).withColumn("has_keyword", has_keyword)


def tag_text(m: DataFrame, spam_terms: DataFrame) -> DataFrame:
    """Prefix the text with marker tokens: [CAPS], [URL:n], [SPAM_WORDS], [MONEY], [EXCITED]."""
    t = F.coalesce(F.col("full_text"), F.lit(""))
    length = F.length(t)
    has_url = t.rlike(r"https?://\S+") | (F.col("urls") > 0)
    tags = F.concat_ws(
        " ",
        F.when(count_of(t, r"(?U)\p{Lu}") / (length + 1) > 0.3, F.lit("[CAPS]")),
        F.when(has_url, F.concat(F.lit("[URL:"), F.col("urls").cast("string"), F.lit("]"))),
        F.when(F.col("keyword_count") > 2, F.lit("[SPAM_WORDS]")),
        F.when(t.rlike(r"(?i)\$\d+|\d+\s?(dollars|euros|usd)"), F.lit("[MONEY]")),
        F.when(count_of(t, "!") > 3, F.lit("[EXCITED]")),
    )
    tagged = F.when(tags == "", t).otherwise(F.concat(tags, F.lit(" "), t))
    counted = m.select("email_id", "full_text", "urls").join(keyword_counts(m, spam_terms), "email_id")
    return counted.select("email_id", tags.alias("tags"), tagged.alias("tagged_text"))


# HTML entities decoded by strip_markup, with their characters (&nbsp; becomes a space).
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]


def plain_text(col: Column) -> Column:
    """Entities decoded, tags and URLs removed, white space collapsed and trimmed."""
    t = F.coalesce(col, F.lit(""))
    for ent, ch in ENTITIES:
        t = F.replace(t, F.lit(ent), F.lit(ch))
    t = F.regexp_replace(t, r"<[^>]*>", "")
    t = F.regexp_replace(t, r"(?:https?://|www\.)\S*", "")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.trim(t)


def strip_markup(m: DataFrame) -> DataFrame:
    return m.select("email_id", plain_text(F.col("full_text")).alias("plain_text"))


def letter_tokens(col: Column) -> Column:
    """Lower-case a-z tokens; every other character separates them."""
    low = F.regexp_replace(F.lower(F.coalesce(col, F.lit(""))), "[^a-z]", " ")
    return F.filter(F.split(low, " "), lambda x: x != "")


def _words_in_place(m: DataFrame, min_len: int = 3) -> DataFrame:
    """``(email_id, pos, word)`` for tokens of at least ``min_len`` letters; one null word if there are none."""
    words = F.filter(letter_tokens(F.col("full_text")), lambda w: F.length(w) >= min_len)
    return m.select("email_id", F.posexplode_outer(words).alias("pos", "word"))


def _in_order(item: Column) -> Column:
    """Aggregate: the non-null ``item`` structs of a message, sorted by their first field."""
    return F.array_sort(F.collect_list(item))


def clean_text(m: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per message: cleaned token array and the tokens joined by single spaces."""
    stops = stop_words.select("word", F.lit(True).alias("is_stop")).distinct()
    kept = F.when(F.col("word").isNotNull() & F.col("is_stop").isNull(), F.struct("pos", "word"))
    words = _words_in_place(m).join(stops, "word", "left").groupBy("email_id").agg(_in_order(kept).alias("kept"))
    return words.select("email_id", F.col("kept.word").alias("tokens"), F.array_join("kept.word", " ").alias("clean_text"))


def stem_words(words: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """``(word, stem)`` of distinct words: the longest suffix that leaves ``min_stem`` characters is replaced.

    Words without a rule keep their form. Of several rules for one suffix the first replacement in
    alphabetical order counts.
    """
    longest = suffix_rules.agg(F.max(F.length("suffix"))).first()[0] or 0
    sizes = F.sequence(F.lit(0), F.least(F.length("word"), F.lit(longest)))
    endings = words.select("word", F.explode(sizes).alias("size")).withColumn("suffix", F.right("word", F.col("size")))
    best = (
        endings.join(suffix_rules, "suffix")
        .filter(F.length("word") - F.col("size") >= F.col("min_stem"))
        .groupBy("word")
        .agg(F.min(F.struct((-F.col("size")).alias("size"), "replacement")).alias("rule"))
    )
    root = F.left("word", F.length("word") + F.col("rule.size"))
    stem = F.coalesce(F.concat(root, F.col("rule.replacement")), F.col("word"))
    return words.join(best, "word", "left").select("word", stem.alias("stem"))


def lemmatize_and_stem(m: DataFrame, stop_words: DataFrame, lemmas: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Clean tokens mapped to their lemma (unknown tokens unchanged), then stemmed by rule.

    Lemma and stem are worked out once for each distinct word of the table. Of several lemmas of a
    token the first in alphabetical order counts.
    """
    words = _words_in_place(m)
    known = lemmas.groupBy(F.col("token").alias("word")).agg(F.min("lemma").alias("lemma"))
    vocabulary = cut_lineage(
        words.select("word").distinct().join(stop_words.select("word"), "word", "left_anti")
        .filter(F.col("word").isNotNull())
        .join(known, "word", "left")
        .select("word", F.coalesce("lemma", "word").alias("lemma"))
    )
    stems = stem_words(vocabulary.select(F.col("lemma").alias("word")).distinct(), suffix_rules)
    forms = vocabulary.join(stems.withColumnRenamed("word", "lemma"), "lemma")
    kept = F.when(F.col("lemma").isNotNull(), F.struct("pos", "lemma", "stem"))
    placed = words.join(forms, "word", "left").groupBy("email_id").agg(_in_order(kept).alias("kept"))
    return placed.select("email_id", F.col("kept.lemma").alias("lemmas"), F.col("kept.stem").alias("stems"))


def sentiment_scores(m: DataFrame, lexicon: DataFrame, negation: float = -0.74) -> DataFrame:
    """Lexicon compound sentiment of subject and body: s / sqrt(s^2 + 15), 0 without lexicon words.

    ``s`` adds up the valences of the field's words. A negator directly before a word multiplies its
    valence by ``negation``; a booster moves it away from zero by its own valence.
    """
    valences = lexicon.filter(F.col("kind") == "word").groupBy("token").agg(F.min("valence").alias("valence"))
    modifiers = (
        lexicon.filter(F.col("kind").isin("negator", "booster"))
        .groupBy(F.col("token").alias("before"))
        .agg(F.max(F.col("kind") == "negator").alias("negates"), F.min(F.when(F.col("kind") == "booster", F.col("valence"))).alias("boost"))
    )

    def words(field: str) -> DataFrame:
        tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col(field), F.lit(""))), F.lit(r"(?U)[\p{L}']+"), 0)
        pairs = bind(tokens, lambda t: F.transform(t, lambda w, i: F.struct(w.alias("token"), F.get(t, i - 1).alias("before"))))
        return m.select("email_id", F.lit(field).alias("field"), F.inline(pairs))

    v = F.col("valence")
    moved = F.when(F.col("negates"), v * negation).otherwise(v + F.signum(v) * F.coalesce("boost", F.lit(0.0)))
    sums = (
        words("subject").unionByName(words("body"))
        .join(valences, "token")
        .join(modifiers, "before", "left")
        .groupBy("email_id")
        .agg(*[F.sum(F.when(F.col("field") == f, moved)).alias(f) for f in ("subject", "body")])
    )
    scores = [
        F.coalesce(F.col(f) / F.sqrt(F.col(f) * F.col(f) + 15.0), F.lit(0.0)).alias(f"{f}_sentiment") for f in ("subject", "body")
    ]
    return m.select("email_id").join(sums, "email_id", "left").select("email_id", *scores)


def ngram_terms(text: Column, ngrams=(1, 2)) -> Column:
    """Lower-cased tokens of 2+ word characters, then adjacent pairs joined by a space."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(?U)\b\w\w+\b"), 0)

    def build(t: Column) -> Column:
        parts = []
        if 1 in ngrams:
            parts.append(t)
        if 2 in ngrams:
            idx = F.when(F.size(t) > 1, F.sequence(F.lit(1), F.size(t) - 1)).otherwise(F.array().cast("array<int>"))
            parts.append(F.transform(idx, lambda i: F.concat_ws(" ", F.element_at(t, i), F.element_at(t, i + 1))))
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    return bind(toks, build)


def _counted(terms: Column) -> Column:
    """The distinct terms of an array with how often each occurs, as structs ``(term, tf)``."""

    def runs(t: Column) -> Column:
        places = F.when(F.size(t) > 0, F.sequence(F.lit(0), F.size(t) - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(places, lambda i: (i == 0) | (F.get(t, i) != F.get(t, i - 1)))
        return bind(starts, lambda s: F.transform(s, lambda i, j: F.struct(F.get(t, i).alias("term"), (F.coalesce(F.get(s, j + 1), F.size(t)) - i).cast("long").alias("tf"))))

    return bind(F.sort_array(terms), runs)


def term_counts(df: DataFrame, text: str = "full_text", ngrams=(1, 2)) -> DataFrame:
    """Long ``(email_id, term, tf)`` counts per message, counted inside each row."""
    return df.select("email_id", F.inline(_counted(ngram_terms(F.col(text), ngrams))))


def vocabulary_from_counts(tf: DataFrame, n_docs: int, max_features: int = 5000) -> DataFrame:
    """The ``max_features`` commonest terms (ties by term) with smooth idf and a 0-based index."""
    vocab = (
        tf.groupBy("term")
        .agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
        .orderBy(F.col("total").desc(), F.col("term").asc())
        .limit(max_features)
    )
    idf = F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0
    return vocab.select("term", idf.alias("idf"), (F.row_number().over(Window.orderBy("term")) - 1).alias("index"))


def fit_tfidf(train: DataFrame, text: str = "full_text", max_features: int = 5000, ngrams=(1, 2)) -> DataFrame:
    """Vocabulary of the ``max_features`` commonest terms (ties by term) with smooth idf."""
    return vocabulary_from_counts(term_counts(train, text, ngrams), train.count(), max_features)


def transform_tfidf(df: DataFrame, vocab: DataFrame, text: str = "full_text", ngrams=(1, 2), sublinear: bool = False, keep=()) -> DataFrame:
    """Long ``(email_id, term, weight)``: tf * idf over the vocabulary, each message scaled to unit length.

    The columns to ``keep`` of the messages stand between ``email_id`` and ``term``.

    The vocabulary is capped by ``max_features``, so every task can hold it and messages stay where they are.
    """
    own = ["email_id", *keep]
    known = vocab.orderBy("index").select("term", "idf").collect()
    if not known:
        return df.select(*own, F.lit("").alias("term"), F.lit(0.0).alias("weight")).limit(0)
    counter = CountVectorizerModel.from_vocabulary([r["term"] for r in known], inputCol="_terms", outputCol="_tf")
    rows = counter.transform(df.select(*own, ngram_terms(F.col(text), ngrams).alias("_terms")))
    if not sublinear:
        rarity = ElementwiseProduct(scalingVec=Vectors.dense([r["idf"] for r in known]), inputCol="_tf", outputCol="_tfidf")
        rows = Normalizer(inputCol="_tfidf", outputCol="_w", p=2.0).transform(rarity.transform(rows))
    vector = F.unwrap_udt("_tf" if sublinear else "_w")
    rows = rows.select(*own, vector.alias("_v")).select(*own, F.inline(F.arrays_zip("_v.indices", "_v.values")).alias("index", "weight"))
    rows = rows.join(F.broadcast(vocab.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(known)], "index int, term string, idf double")), "index")
    if sublinear:
        rows = rows.withColumn("weight", (1.0 + F.log("weight")) * F.col("idf"))
        rows = rows.withColumn("weight", F.col("weight") / F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("email_id"))))
    return rows.select(*own, "term", "weight")


def tfidf_features(m: DataFrame, max_features: int = 5000) -> DataFrame:
    """TF-IDF of word 1- and 2-grams over the whole table's capped vocabulary."""
    return transform_tfidf(m, fit_tfidf(m, max_features=max_features))


def prepare_sequence_inputs(m: DataFrame, split: DataFrame, max_chars: int = 1000) -> DataFrame:
    """``subject [SEP] body`` cut to ``max_chars`` with its split."""
    text = F.left(F.concat(F.col("subject"), F.lit(" [SEP] "), F.col("body")), F.lit(max_chars))
    return m.select("email_id", text.alias("text"), "label").join(split.select("email_id", "split"), "email_id")


def url_domains(text: Column) -> Column:
    """Hosts of http(s) URLs and www. names, lower-cased, without 'www.', 'localhost' dropped."""
    hosts = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"(?i)(?:https?://|\b(?=www\.))([a-z0-9.-]+)"), 1
    )
    cleaned = F.transform(
        hosts, lambda h: F.regexp_replace(F.regexp_replace(F.lower(h), r"^www\.", ""), r"[.-]+$", "")
    )
    return F.filter(cleaned, lambda h: (h != "") & (h != "localhost"))


def top_by_group(counts: DataFrame, group: list[str], item: str, k: int, count_col: str = "count") -> DataFrame:
    """Top ``k`` items per group by count, ties by item; ``rank`` 1..k."""
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_tokens(m: DataFrame, stop_words: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` commonest non-stop words of 3+ letters per label and field."""
    parts = []
    for f in ("subject", "body"):
        words = F.regexp_extract_all(F.lower(F.coalesce(F.col(f), F.lit(""))), F.lit(r"(?U)\b[a-z]{3,}\b"), 0)
        parts.append(m.select("label", F.lit(f).alias("field"), F.explode(words).alias("word")))
    counts = parts[0].unionByName(parts[1]).groupBy("label", "field", "word").agg(F.count(F.lit(1)).alias("count"))
    top = top_by_group(counts.join(stop_words, "word", "left_anti"), ["label", "field"], "word", k)
    return top.select("label", "field", F.col("rank").cast("int"), "word", F.col("count").cast("long"))


def top_domains(m: DataFrame, k: int = 10, min_url_count: int = 2) -> DataFrame:
    """Top sender domains and URL domains per label."""
    snd = m.select(F.lit("sender").alias("source"), "label", sender_domain(F.col("sender")).alias("domain"))
    url = m.select(F.lit("url").alias("source"), "label", F.explode(url_domains(F.col("full_text"))).alias("domain"))
    counts = snd.unionByName(url).groupBy("source", "label", "domain").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.filter((F.col("source") == "sender") | (F.col("count") >= min_url_count))
    top = top_by_group(counts, ["source", "label"], "domain", k)
    return top.select("source", "label", F.col("rank").cast("int"), "domain", F.col("count").cast("long"))


def numeric_tokens(train: DataFrame, df: DataFrame, cols: list[str], text_col: str = "text") -> DataFrame:
    """Append ``NUM{j}_{int(100 z)}`` tokens to ``text_col``, z standardised with train statistics.

    Train means and population standard deviations come from one aggregate;
    a constant column gives z = 0. The truncating cast keeps the sign, so
    -0.5 standard deviations becomes ``NUM0_-50``.
    """
    st = train.agg(*[F.avg(c).alias(f"m{j}") for j, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s{j}") for j, c in enumerate(cols)]).first()
    tokens = []
    for j, c in enumerate(cols):
        mu, sd = st[f"m{j}"] or 0.0, st[f"s{j}"] or 0.0
        z = (F.coalesce(F.col(c).cast("double"), F.lit(mu)) - mu) / sd if sd else F.lit(0.0)
        tokens.append(F.concat(F.lit(f"NUM{j}_"), (z * 100).cast("long").cast("string")))
    return df.withColumn(text_col, F.concat_ws(" ", F.col(text_col), *tokens))
