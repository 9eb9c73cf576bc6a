"""Reference SQL (DuckDB dialect) stating what the core jobs return.

Each constant computes one step directly from the input tables (registered
as views under their table names) or from the steps before it, with plain
joins, windows and aggregates.  :func:`all_queries` assembles, for each job
that has a reference, one self-contained query; the tests run it next to
the Spark job and compare.  DuckDB's regular expressions have no
look-behind, so the text rules spell their boundaries out with groups.
"""

from __future__ import annotations

# One current row per post id, with copy and version counts.
CURRENT_POSTS = """
current_posts AS (
  SELECT k.post_id, k.gold, k.post_date, k.query, k.author, k.text, k.ingested_at, v.n_copies, v.n_versions
  FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC NULLS LAST,
      text DESC NULLS LAST, gold DESC NULLS LAST, post_date DESC NULLS LAST, author DESC NULLS LAST,
      query DESC NULLS LAST) AS rn
    FROM posts) k
  JOIN (SELECT post_id, count(*) AS n_copies,
               count(DISTINCT struct_pack(g := gold, d := post_date, q := query, a := author, t := text)) AS n_versions
        FROM posts GROUP BY post_id) v USING (post_id)
  WHERE k.rn = 1
)"""

# UTC instant and month of each current post's date string.
DATED_POSTS = r"""
date_parts AS (
  SELECT *, trim(post_date, ' ' || chr(9) || chr(10) || chr(13)) AS _s FROM current_posts
),
dated_posts AS (
  SELECT * EXCLUDE (_s, _iso),
         CAST(date_trunc('month', ts) AS DATE) AS period
  FROM (
    SELECT *, try_strptime(_iso, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS ts FROM (
      SELECT *, CASE
        WHEN regexp_full_match(_s, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) (PST|PDT|\+0000) ([0-9]{4})')
        THEN regexp_extract(_s, ' ([0-9]{4})$', 1) || '-' ||
             lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                     substr(_s, 5, 3)) AS VARCHAR), 2, '0') || '-' ||
             substr(_s, 9, 2) || 'T' || substr(_s, 12, 8) ||
             CASE regexp_extract(_s, ' (PST|PDT|\+0000) ', 1) WHEN 'PST' THEN '-0800' WHEN 'PDT' THEN '-0700' ELSE '+0000' END
        WHEN regexp_full_match(_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN substr(_s, 1, 19) || '+0000'
      END AS _iso FROM date_parts)))"""

# Word lists: one row per (list, word), the last line winning.
WORD_LISTS = r"""
list_lines AS (
  SELECT list_name, line_no,
         regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^\s+|\s+$', '', 'g') AS line
  FROM resource_lines
),
list_parsed AS (
  SELECT list_name, line_no,
    CASE WHEN list_name IN ('slang', 'contractions', 'opposites') AND strpos(line, '::') > 0
           THEN trim(substr(line, 1, strpos(line, '::') - 1))
         WHEN list_name = 'dictionary' THEN trim(split_part(line, ',', 1))
         WHEN list_name = 'stop_words' THEN line END AS word,
    CASE WHEN list_name IN ('slang', 'contractions', 'opposites')
           THEN trim(substr(line, strpos(line, '::') + 2)) END AS replacement
  FROM list_lines WHERE line <> ''
),
word_lists AS (
  SELECT list_name, word, arg_max(replacement, line_no) AS replacement
  FROM list_parsed WHERE word IS NOT NULL AND word <> '' GROUP BY list_name, word
)"""

# Sense members and the base lexicon.
BASE_LEXICON = r"""
sense_members AS (
  SELECT synset_id, pos_class, pos, neg, unnest(string_split_regex(trim(terms), '\s+')) AS member FROM senses
),
sense_rows AS (
  SELECT synset_id, pos_class,
         nullif(lower(trim(regexp_extract(member, '^(.*)#([^#]*)$', 1))), '') AS word,
         TRY_CAST(regexp_extract(member, '^(.*)#([^#]*)$', 2) AS INTEGER) AS sense_rank, pos, neg,
         coalesce(pos IS NOT NULL AND neg IS NOT NULL AND pos BETWEEN 0 AND 1 AND neg BETWEEN 0 AND 1
           AND pos + neg <= 1 AND pos_class IN ('a','n','r','v')
           AND nullif(lower(trim(regexp_extract(member, '^(.*)#([^#]*)$', 1))), '') IS NOT NULL
           AND TRY_CAST(regexp_extract(member, '^(.*)#([^#]*)$', 2) AS INTEGER) > 0
           AND regexp_matches(member, '#'), false) AS valid
  FROM sense_members WHERE member <> ''
),
base_lexicon AS (
  SELECT word, pos_class, pos, neg, 1 - pos - neg AS objectivity, pos - neg AS score FROM (
    SELECT word, pos_class, sum(pos / sense_rank) / sum(1.0 / sense_rank) AS pos,
           sum(neg / sense_rank) / sum(1.0 / sense_rank) AS neg
    FROM (SELECT word, pos_class, sense_rank, arg_max(pos, synset_id) AS pos, arg_max(neg, synset_id) AS neg
          FROM sense_rows WHERE valid GROUP BY word, pos_class, sense_rank)
    GROUP BY word, pos_class)
)"""

# Each corpus word's most frequent tag.
TAG_TABLE = """
tag_counts AS (
  SELECT lower(trim(word)) AS word, tag, count(*) AS n_tag FROM tagged_corpus
  WHERE tag IS NOT NULL AND lower(trim(word)) <> '' GROUP BY 1, 2
),
tag_table AS (
  SELECT word, tag, n, n_tag FROM (
    SELECT *, sum(n_tag) OVER (PARTITION BY word) AS n,
           row_number() OVER (PARTITION BY word ORDER BY n_tag DESC, tag) AS rn FROM tag_counts)
  WHERE rn = 1
)"""

# Tokens of dated posts with tag and class.
TOKENS = """
tokens AS (
  SELECT post_id, period, gold, CAST(i - 1 AS INTEGER) AS idx, w[i] AS word,
         coalesce(t.tag, 'NN') AS tag,
         CASE WHEN coalesce(t.tag, 'NN') IN ('JJ','JJR','JJS') THEN 'a'
              WHEN coalesce(t.tag, 'NN') IN ('NN','NNS','NNP','NNPS') THEN 'n'
              WHEN coalesce(t.tag, 'NN') IN ('RB','RBR','RBS') THEN 'r'
              WHEN coalesce(t.tag, 'NN') IN ('VB','VBD','VBG','VBN','VBP','VBZ') THEN 'v'
              ELSE 'other' END AS pos_class
  FROM (SELECT post_id, period, gold, regexp_extract_all(lower(text), '[a-z0-9'']+') AS w
        FROM dated_posts WHERE period IS NOT NULL AND text IS NOT NULL) p,
       range(1, len(w) + 1) r(i)
  LEFT JOIN tag_table t ON t.word = w[i]
)"""

# Dictionary gate, length filter, frequencies and pruning.
GATE = """
dictionary_words AS (SELECT word FROM word_lists WHERE list_name = 'dictionary'),
gate AS (
  SELECT p.post_id, p.period, p.gold, CAST(coalesce(c.n_tokens, 0) AS INTEGER) AS n_tokens,
         CAST(coalesce(c.n_dict, 0) AS INTEGER) AS n_dict,
         CASE WHEN coalesce(c.n_tokens, 0) = 0 THEN 'blank'
              WHEN coalesce(c.n_dict, 0) < 2 THEN 'not_in_dictionary' END AS reject_reason
  FROM dated_posts p
  LEFT JOIN (SELECT post_id, count(*) AS n_tokens, count(d.word) AS n_dict
             FROM tokens t LEFT JOIN dictionary_words d ON d.word = t.word GROUP BY post_id) c USING (post_id)
  WHERE p.period IS NOT NULL
),
length_ok AS (
  SELECT t.* FROM tokens t JOIN gate g USING (post_id) WHERE g.reject_reason IS NULL AND length(t.word) >= 3
),
word_frequencies AS (SELECT period, word, count(*) AS n FROM length_ok GROUP BY period, word),
pruned AS (
  SELECT l.*, f.n AS n_period, f.n >= 11 AS kept FROM length_ok l JOIN word_frequencies f USING (period, word)
)"""

# Lemma table over the corpus vocabulary.
LEMMAS = """
suffix_rules(pos_class, priority, suffix, replacement) AS (VALUES
  ('n', 1, 's', ''), ('n', 2, 'ses', 's'), ('n', 3, 'xes', 'x'), ('n', 4, 'zes', 'z'),
  ('n', 5, 'ches', 'ch'), ('n', 6, 'shes', 'sh'), ('n', 7, 'men', 'man'), ('n', 8, 'ies', 'y'),
  ('v', 9, 's', ''), ('v', 10, 'ies', 'y'), ('v', 11, 'es', 'e'), ('v', 12, 'es', ''),
  ('v', 13, 'ed', 'e'), ('v', 14, 'ed', ''), ('v', 15, 'ing', 'e'), ('v', 16, 'ing', ''),
  ('a', 17, 'er', ''), ('a', 18, 'est', ''), ('a', 19, 'er', 'e'), ('a', 20, 'est', 'e')),
vocabulary AS (SELECT DISTINCT word, pos_class FROM tokens WHERE pos_class IN ('a','n','r','v')),
lemma_candidates AS (
  SELECT v.word, v.pos_class, 0 AS priority, i.lemma FROM vocabulary v
  JOIN irregular_forms i ON i.word = v.word AND i.pos_class = v.pos_class
  UNION ALL
  SELECT v.word, v.pos_class, r.priority,
         substr(v.word, 1, length(v.word) - length(r.suffix)) || r.replacement AS lemma
  FROM vocabulary v JOIN suffix_rules r ON r.pos_class = v.pos_class AND suffix(v.word, r.suffix)
  JOIN word_index x ON x.word = substr(v.word, 1, length(v.word) - length(r.suffix)) || r.replacement
                   AND x.pos_class = v.pos_class
),
lemma_table AS (
  SELECT v.word, v.pos_class, coalesce(c.lemma, v.word) AS lemma,
         CASE WHEN c.priority = 0 THEN 'irregular' WHEN c.priority > 0 THEN 'rule'
              WHEN x.word IS NOT NULL THEN 'index' ELSE 'none' END AS source
  FROM vocabulary v
  LEFT JOIN (SELECT word, pos_class, arg_min(lemma, struct_pack(p := priority, l := lemma)) AS lemma,
                    min(priority) AS priority FROM lemma_candidates GROUP BY word, pos_class) c USING (word, pos_class)
  LEFT JOIN word_index x ON x.word = v.word AND x.pos_class = v.pos_class
)"""

# Lemmas, negators, negation, stop words and reasons.
NEGATION = """
lemmatized AS (
  SELECT p.post_id, p.idx, p.period, p.gold,
         CASE WHEN p.tag IN ('VBD','VBG','VBN','VBP','VBZ','NNS','NNPS') THEN coalesce(l.lemma, p.word)
              ELSE p.word END AS word,
         p.word AS original, p.tag, p.pos_class
  FROM pruned p LEFT JOIN lemma_table l USING (word, pos_class)
  WHERE p.kept AND length(CASE WHEN p.tag IN ('VBD','VBG','VBN','VBP','VBZ','NNS','NNPS')
                               THEN coalesce(l.lemma, p.word) ELSE p.word END) >= 3
),
negators AS (
  SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY idx, sub) - 1 AS INTEGER) AS idx,
         period, gold, word, tag, pos_class
  FROM (
    SELECT post_id, idx, period, gold, 0 AS sub,
           CASE WHEN word IN ('none','no') THEN 'not' ELSE word END AS word,
           CASE WHEN word IN ('none','no') THEN 'RB' ELSE tag END AS tag,
           CASE WHEN word IN ('none','no') THEN 'r' ELSE pos_class END AS pos_class
    FROM (SELECT *, lag(word) OVER (PARTITION BY post_id ORDER BY idx) AS prev FROM lemmatized)
    WHERE NOT (word = 'of' AND coalesce(prev = 'none', false))
    UNION ALL
    SELECT post_id, idx, period, gold, 1, 'any', 'DT', 'other'
    FROM (SELECT *, lag(word) OVER (PARTITION BY post_id ORDER BY idx) AS prev FROM lemmatized)
    WHERE word IN ('none','no')
  )
),
opposites AS (SELECT word, replacement FROM word_lists WHERE list_name = 'opposites'),
negated AS (
  SELECT s.post_id, s.idx, s.period, s.gold,
         CASE WHEN s.idx = s._end AND s.pos_class = 'a' AND o.replacement IS NOT NULL THEN o.replacement
              ELSE s.word END AS word,
         s.tag, s.pos_class,
         coalesce(s.idx = s._end, false) AND NOT (s.pos_class = 'a' AND o.replacement IS NOT NULL) AS negated
  FROM (
    SELECT *, max(_target) OVER (PARTITION BY post_id ORDER BY idx ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS _end
    FROM (
      SELECT *, CASE WHEN word = 'not' AND tag = 'RB' THEN
               min(CASE WHEN pos_class IN ('v','a') THEN idx END)
                 OVER (PARTITION BY post_id ORDER BY idx ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) END AS _target
      FROM negators)
  ) s LEFT JOIN opposites o ON o.word = s.word
  WHERE s._end IS NULL OR s.idx >= s._end
),
stop_words AS (SELECT word FROM word_lists WHERE list_name = 'stop_words'),
final_tokens AS (SELECT n.* FROM negated n WHERE n.word NOT IN (SELECT word FROM stop_words)),
reasons AS (
  SELECT g.post_id, g.period, g.gold, CAST(coalesce(f.n_final, 0) AS INTEGER) AS n_final,
    coalesce(g.reject_reason,
      CASE WHEN coalesce(p.n_len, 0) = 0 THEN 'only_short_words'
           WHEN coalesce(p.n_kept, 0) = 0 THEN 'only_rare_words'
           WHEN coalesce(n.n_neg, 0) > 0 AND coalesce(f.n_final, 0) = 0 THEN 'only_stop_words'
           WHEN coalesce(f.n_final, 0) < 3 THEN 'too_few_tokens' END) AS reject_reason
  FROM gate g
  LEFT JOIN (SELECT post_id, count(*) AS n_len, count(*) FILTER (WHERE kept) AS n_kept FROM pruned GROUP BY 1) p USING (post_id)
  LEFT JOIN (SELECT post_id, count(*) AS n_neg FROM negated GROUP BY 1) n USING (post_id)
  LEFT JOIN (SELECT post_id, count(*) AS n_final FROM final_tokens GROUP BY 1) f USING (post_id)
)"""

# Token and post scores.
SCORES = """
token_scores AS (
  SELECT f.post_id, f.idx, f.word, f.tag, f.pos_class, f.negated, f.period, f.gold,
    CASE WHEN f.pos_class IN ('a','r') THEN s *
           CASE WHEN f.tag IN ('JJR','RBR') THEN 1.1 WHEN f.tag IN ('JJS','RBS') THEN 1.2 ELSE 1.0 END
         WHEN f.pos_class IN ('v','n') THEN CASE WHEN f.negated THEN -s ELSE s END END AS score
  FROM (
    SELECT f.*, coalesce(b1.score, CASE WHEN (f.pos_class IN ('a','r') AND f.tag IN ('JJR','JJS','RBR','RBS'))
                                              OR f.pos_class = 'v'
                                              OR (f.pos_class = 'n' AND f.tag IN ('NNS','NNPS'))
                                         THEN b2.score END) AS s
    FROM final_tokens f
    LEFT JOIN base_lexicon b1 ON b1.word = f.word AND b1.pos_class = f.pos_class
    LEFT JOIN lemma_table l ON l.word = f.word AND l.pos_class = f.pos_class
    LEFT JOIN base_lexicon b2 ON b2.word = l.lemma AND b2.pos_class = f.pos_class
  ) f
),
scored_posts AS (
  SELECT r.post_id, r.period, r.gold, r.reject_reason,
         CAST(CASE WHEN r.reject_reason IS NULL THEN coalesce(a.n_hits, 0) ELSE 0 END AS INTEGER) AS n_hits,
         CASE WHEN r.reject_reason IS NULL AND a.n_hits > 0 THEN a.mean END AS score,
         CASE WHEN r.reject_reason IS NOT NULL OR coalesce(a.n_hits, 0) = 0 THEN 5
              WHEN round(a.mean, 9) > 0 THEN 4 WHEN round(a.mean, 9) < 0 THEN 0 ELSE 2 END AS pred
  FROM reasons r
  LEFT JOIN (SELECT post_id, count(score) AS n_hits, avg(score) AS mean FROM token_scores GROUP BY 1) a USING (post_id)
)"""

# Unknown words of accepted posts and the post-level dictionaries.
DICTIONARIES = """
oov_words AS (
  SELECT t.post_id, t.idx, t.period, t.word, t.tag, t.gold, s.pred
  FROM token_scores t JOIN scored_posts s USING (post_id)
  WHERE t.score IS NULL AND s.reject_reason IS NULL
),
oov_labels AS (
  SELECT *, 'gold' AS label_source, gold AS label FROM oov_words
  UNION ALL SELECT *, 'pred', pred FROM oov_words
),
top_tags AS (
  SELECT period, word, arg_min(tag, struct_pack(k := -n, t := tag)) AS top_tag
  FROM (SELECT period, word, tag, count(*) AS n FROM oov_words GROUP BY 1, 2, 3) GROUP BY 1, 2
),
oov_post_stats AS (
  SELECT d.period, d.label_source, d.word, t.top_tag, n_pos, n_neg, n_neutral, n_none, n_total
  FROM (SELECT period, label_source, word,
               count(DISTINCT post_id) FILTER (WHERE label = 4) AS n_pos,
               count(DISTINCT post_id) FILTER (WHERE label = 0) AS n_neg,
               count(DISTINCT post_id) FILTER (WHERE label = 2) AS n_neutral,
               count(DISTINCT post_id) FILTER (WHERE label = 5) AS n_none,
               count(DISTINCT post_id) AS n_total
        FROM oov_labels GROUP BY 1, 2, 3) d JOIN top_tags t USING (period, word)
),
oov_token_stats AS (
  SELECT d.period, d.label_source, d.word, t.top_tag, n_pos, n_neg, n_neutral, n_none, n_total
  FROM (SELECT period, label_source, word,
               count(*) FILTER (WHERE label = 4) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
               count(*) FILTER (WHERE label = 2) AS n_neutral, count(*) FILTER (WHERE label = 5) AS n_none,
               count(*) AS n_total
        FROM oov_labels GROUP BY 1, 2, 3) d JOIN top_tags t USING (period, word)
),
share_lexicon AS (
  SELECT period, label_source, word, top_tag, n_pos, n_neg, n_pos + n_neg AS support,
         n_pos / (n_pos + n_neg) AS p_pos, n_neg / (n_pos + n_neg) AS p_neg,
         n_pos / (n_pos + n_neg) - n_neg / (n_pos + n_neg) AS score
  FROM oov_post_stats WHERE n_pos >= 6 AND n_neg >= 6
)"""

_CHAIN = [CURRENT_POSTS, DATED_POSTS, WORD_LISTS, BASE_LEXICON, TAG_TABLE, TOKENS, GATE, LEMMAS, NEGATION,
          SCORES, DICTIONARIES]
_NEEDS = {
    "current_posts": 1, "dated_posts": 2, "word_lists": 3, "base_lexicon": 4, "tag_table": 5, "tokens": 6,
    "gate": 7, "lemma_table": 8, "final_tokens": 9, "scored_posts": 10, "dictionaries": 11,
}

# Final selects of the jobs that have a reference, with the last step they need.
_SELECTS = {
    "deduplicate_posts": ("current_posts", "SELECT * FROM current_posts"),
    "parse_post_dates": ("dated_posts", "SELECT post_id, ts, period FROM dated_posts"),
    "read_word_lists": ("word_lists", "SELECT * FROM word_lists"),
    "read_senses": ("base_lexicon", "SELECT * FROM sense_rows"),
    "build_base_lexicon": ("base_lexicon", "SELECT * FROM base_lexicon"),
    "fit_tag_table": ("tag_table", "SELECT * FROM tag_table"),
    "tag_pos": ("tokens", "SELECT post_id, period, gold, idx, word, tag, pos_class FROM tokens"),
    "dictionary_gate": ("gate", "SELECT post_id, period, n_tokens, n_dict, reject_reason FROM gate"),
    "filter_token_length": ("gate", "SELECT post_id, period, gold, idx, word, tag, pos_class FROM length_ok"),
    "word_frequencies": ("gate", "SELECT * FROM word_frequencies"),
    "prune_rare_words": ("gate", "SELECT post_id, idx, period, word, n_period, kept FROM pruned"),
    "build_lemma_table": ("lemma_table", "SELECT * FROM lemma_table"),
    "lemmatize": ("final_tokens", "SELECT * FROM lemmatized"),
    "normalize_negators": ("final_tokens", "SELECT * FROM negators"),
    "apply_negation": ("final_tokens", "SELECT * FROM negated"),
    "remove_stop_words": ("final_tokens", "SELECT * FROM final_tokens"),
    "require_min_tokens": ("final_tokens", "SELECT post_id, period, n_final, reject_reason FROM reasons"),
    "score_tokens": ("scored_posts",
                     "SELECT post_id, idx, word, tag, pos_class, negated, score FROM token_scores"),
    "score_posts": ("scored_posts", "SELECT * FROM scored_posts"),
    "confusion_matrix": ("scored_posts",
                         "SELECT period, gold, pred, count(*) AS n FROM scored_posts GROUP BY 1, 2, 3"),
    "rejection_stats": ("final_tokens",
                        "SELECT period, reject_reason, count(*) AS n FROM reasons GROUP BY 1, 2"),
    "oov_words": ("dictionaries", "SELECT * FROM oov_words"),
    "oov_token_stats": ("dictionaries", "SELECT * FROM oov_token_stats"),
    "oov_post_stats": ("dictionaries", "SELECT * FROM oov_post_stats"),
    "share_lexicon": ("dictionaries", "SELECT * FROM share_lexicon"),
    "normalize_text": ("current_posts",
                       "SELECT post_id, clean_text, clean_text = '' AS is_blank FROM (SELECT post_id, "
                       "trim(regexp_replace(lower(coalesce(text, '')), '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
                       "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+', ' ', 'g')) AS clean_text FROM current_posts)"),
}


def all_queries() -> dict[str, str]:
    """Self-contained reference SQL of every job that has one, by job name."""
    out = {}
    for name, (step, select) in _SELECTS.items():
        ctes = ",".join(_CHAIN[: _NEEDS[step]])
        out[name] = f"WITH {ctes}\n{select}"
    return out


def query_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return all_queries()[name]
