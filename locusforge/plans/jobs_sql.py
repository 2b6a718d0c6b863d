"""Reference SQL (DuckDB dialect) for the jobs in :mod:`locusforge.plans.jobs`.

Each constant states, over the raw input tables registered as views under their own names, what
the job of the same name returns. They exist to test the Spark plans against an independent
engine; they are written for clarity, not speed. Shared steps are defined once as CTE text and
composed into the per-job statements.
"""

from locusforge.functions.stats import oracle_nlog10p_sql

# Canonical sumstats: keyed, cleaned, one row per (study_id, variant_id).
CANONICAL_SUMSTATS_CTE = """
raw_clean AS (
  SELECT study_id,
         regexp_replace(hm_chrom, '^chr', '', 'i') AS chrom,
         hm_pos AS pos,
         upper(trim(hm_other_allele)) AS ref,
         upper(trim(hm_effect_allele)) AS alt,
         hm_rsid AS rsid,
         CASE WHEN isnan(hm_effect_allele_frequency) THEN NULL ELSE hm_effect_allele_frequency END AS maf,
         CASE WHEN isnan(p_value) THEN NULL ELSE p_value END AS p,
         CASE WHEN isnan(beta) THEN NULL ELSE beta END AS beta,
         CASE WHEN isnan(standard_error) THEN NULL ELSE standard_error END AS se,
         release, loaded_at
  FROM gwas_sumstats
  WHERE hm_chrom IS NOT NULL AND study_id IS NOT NULL AND hm_pos IS NOT NULL
    AND hm_other_allele IS NOT NULL AND hm_effect_allele IS NOT NULL
),
ranked AS (
  SELECT *, chrom || '_' || pos || '_' || ref || '_' || alt AS variant_id,
         row_number() OVER (PARTITION BY study_id, chrom || '_' || pos || '_' || ref || '_' || alt
                            ORDER BY release DESC, loaded_at DESC, p ASC NULLS LAST,
                                     beta DESC NULLS LAST, se DESC NULLS LAST,
                                     maf DESC NULLS LAST, rsid DESC NULLS LAST) AS rn
  FROM raw_clean
),
sumstats AS (
  SELECT study_id, variant_id, rsid, chrom, pos, ref, alt, maf, p, beta, se,
         CASE WHEN se <> 0 THEN beta / se END AS z
  FROM ranked WHERE rn = 1
)"""

# Loci: one row per study_id + '_' + lead key, with a +/-500 kb window.
LOCI_CTE = """
lead_keys AS (
  SELECT study_id,
         regexp_replace(chrom, '^chr', '', 'i') AS chrom, pos,
         regexp_replace(chrom, '^chr', '', 'i') || '_' || pos || '_' || upper(trim(ref)) || '_'
           || upper(trim(alt)) AS lead_id
  FROM study_loci
),
loci AS (
  SELECT DISTINCT k.study_id || '_' || k.lead_id AS locus_id, k.study_id, k.lead_id, k.chrom, k.pos,
         k.pos - 500000 AS start, k.pos + 500000 AS "end", s.n_samples AS n_sample
  FROM lead_keys k LEFT JOIN studies s ON s.study_id = k.study_id
  WHERE k.study_id || '_' || k.lead_id IS NOT NULL
)"""

# Panel recoded to count alt alleles, with call statistics.
PANEL_CTE = """
panel_recoded AS (
  SELECT regexp_replace(chrom, '^chr', '', 'i') || '_' || pos || '_' || upper(trim(ref)) || '_'
           || upper(trim(alt)) AS variant_id,
         regexp_replace(chrom, '^chr', '', 'i') AS chrom, pos,
         upper(trim(ref)) AS ref, upper(trim(alt)) AS alt,
         CASE WHEN upper(trim(counted_allele)) = upper(trim(ref))
              THEN list_transform(dosages, lambda x: CASE WHEN x IS NULL THEN NULL ELSE (2 - x)::TINYINT END)
              ELSE dosages END AS dosages
  FROM panel_variants
  WHERE len(dosages) = (SELECT count(*) FROM panel_samples)
),
panel AS (
  SELECT *,
         CASE WHEN n_called > 0 THEN dsum / (2.0 * n_called) END AS alt_freq,
         least(CASE WHEN n_called > 0 THEN dsum / (2.0 * n_called) END,
               1 - CASE WHEN n_called > 0 THEN dsum / (2.0 * n_called) END) AS maf
  FROM (SELECT *, len(list_filter(dosages, lambda x: x IS NOT NULL))::INTEGER AS n_called,
               coalesce(list_sum(list_transform(dosages, lambda x: x::BIGINT)), 0) AS dsum
        FROM panel_recoded)
)"""

LOCUS_VARIANTS_CTE = """
lv_cut AS (
  SELECT l.locus_id, s.*
  FROM sumstats s JOIN loci l
    ON s.study_id = l.study_id AND s.chrom = l.chrom AND s.pos BETWEEN l.start AND l."end"
  WHERE s.variant_id IN (SELECT variant_id FROM panel WHERE maf >= 0.001)
),
locus_variants AS (
  SELECT locus_id, variant_id,
         (row_number() OVER (PARTITION BY locus_id ORDER BY pos, variant_id) - 1)::INTEGER AS idx,
         rsid, chrom, pos, ref, alt, maf, p, beta, se, z
  FROM lv_cut
)"""


def _pearson(x: str, y: str) -> str:
    """Pairwise-complete Pearson r of two dosage lists, as DuckDB list expressions."""
    both = f"{x}[i] IS NOT NULL AND {y}[i] IS NOT NULL"
    rng = f"range(1, len({x}) + 1)"

    def s(expr: str) -> str:
        return (f"list_sum(list_transform({rng}, lambda i: CASE WHEN {both} "
                f"THEN ({expr})::BIGINT ELSE 0 END))")
    n, sx, sy = s("1"), s(f"{x}[i]"), s(f"{y}[i]")
    sxx, syy, sxy = s(f"{x}[i] * {x}[i]"), s(f"{y}[i] * {y}[i]"), s(f"{x}[i] * {y}[i]")
    return (f"(SELECT CASE WHEN n >= 2 AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0 "
            f"THEN greatest(-1.0, least(1.0, (n * sxy - sx * sy)::DOUBLE / "
            f"(sqrt((n * sxx - sx * sx)::DOUBLE) * sqrt((n * syy - sy * sy)::DOUBLE)))) END "
            f"FROM (SELECT {n} AS n, {sx} AS sx, {sy} AS sy, {sxx} AS sxx, {syy} AS syy, "
            f"{sxy} AS sxy))")


LEAD_LD_CTE = f"""
leads AS (
  SELECT l.locus_id, l.lead_id, p.chrom, p.pos AS lead_pos, p.dosages AS lead_dosages
  FROM loci l JOIN panel p ON p.variant_id = l.lead_id
),
lead_ld AS (
  SELECT d.locus_id, q.variant_id,
         CASE WHEN q.variant_id = d.lead_id AND r IS NOT NULL THEN 1.0 ELSE r END AS r_lead,
         CASE WHEN q.variant_id = d.lead_id AND r IS NOT NULL THEN 1.0 ELSE r * r END AS R2
  FROM leads d JOIN panel q ON q.chrom = d.chrom AND abs(q.pos - d.lead_pos) <= 1000000,
       LATERAL (SELECT {_pearson('q.dosages', 'd.lead_dosages')} AS r)
)"""

QC_CTE = f"""
ctx0 AS (
  SELECT v.*, l.lead_id, coalesce(v.variant_id = l.lead_id, false) AS is_lead, ll.r_lead, ll.R2
  FROM locus_variants v JOIN loci l USING (locus_id)
  LEFT JOIN lead_ld ll ON ll.locus_id = v.locus_id AND ll.variant_id = v.variant_id
),
ctx1 AS (
  SELECT *, bool_or(is_lead) OVER (PARTITION BY locus_id) AS lead_matched,
         max(CASE WHEN is_lead THEN z END) OVER (PARTITION BY locus_id) AS z_lead
  FROM ctx0
),
ctx AS (
  SELECT * REPLACE (CASE WHEN lead_matched THEN r_lead END AS r_lead,
                    CASE WHEN lead_matched THEN R2 END AS R2),
         avg(CASE WHEN lead_matched THEN R2 END) OVER (PARTITION BY locus_id) AS r_mean
  FROM ctx1
),
qc0 AS (
  SELECT *,
    CASE WHEN is_lead OR z IS NULL OR r_mean IS NULL OR z_lead IS NULL THEN NULL
         WHEN abs(1 - r_mean * r_mean) < 1e-12 THEN
              CASE WHEN abs((z - r_mean * z_lead) ^ 2) < 1e-12 THEN NULL ELSE 'inf'::DOUBLE END
         ELSE (z - r_mean * z_lead) ^ 2 / (1 - r_mean * r_mean) END AS t_dentist_s
  FROM ctx
),
qc AS (
  SELECT *, {oracle_nlog10p_sql('t_dentist_s')} AS nlog10p_dentist_s FROM qc0
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


INGEST_SUMSTATS_SQL = _with(CANONICAL_SUMSTATS_CTE) + """
SELECT * FROM sumstats"""

STANDARDIZE_SUMSTATS_SQL = """
SELECT hm_variant_id AS ID, hm_rsid AS rsid, hm_chrom AS chromosome, hm_pos AS position,
       hm_other_allele AS allele1, hm_effect_allele AS allele2,
       CASE WHEN isnan(hm_effect_allele_frequency) THEN NULL ELSE hm_effect_allele_frequency END AS maf,
       CASE WHEN isnan(p_value) THEN NULL ELSE p_value END AS p,
       CASE WHEN isnan(beta) THEN NULL ELSE beta END AS beta,
       CASE WHEN isnan(standard_error) THEN NULL ELSE standard_error END AS se,
       CASE WHEN standard_error <> 0 AND NOT isnan(standard_error) AND NOT isnan(beta)
            THEN beta / standard_error END AS z
FROM gwas_sumstats WHERE hm_chrom IS NOT NULL"""

FILTER_REGION_SQL = _with(CANONICAL_SUMSTATS_CTE) + """
SELECT study_id, variant_id, pos, z FROM sumstats
WHERE chrom = '1' AND pos BETWEEN 10000000 AND 10250000"""

WITH_NLOG10P_SQL = _with(CANONICAL_SUMSTATS_CTE) + f"""
SELECT study_id, variant_id, {oracle_nlog10p_sql('z * z')} AS nlog10p,
       CASE WHEN p > 0 THEN -log10(p) END AS nlog10p_reported
FROM sumstats"""

LEAD_BY_PVALUE_SQL = _with(CANONICAL_SUMSTATS_CTE) + """,
e AS (
  SELECT study_id, variant_id, p,
         CASE WHEN p = 0 THEN -2147483648 ELSE floor(log10(p))::INTEGER END AS pValueExponent
  FROM sumstats WHERE p IS NOT NULL AND p >= 0
)
SELECT study_id, variant_id, pValueExponent, p FROM (
  SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY pValueExponent, p, variant_id) AS rn
  FROM e) WHERE rn = 1"""

KEYS_CTE = """
keys AS (
  SELECT DISTINCT key FROM (
    SELECT hm_variant_id AS key FROM gwas_sumstats
    UNION ALL SELECT variant_id FROM panel_variants
    UNION ALL SELECT variant_id FROM study_loci) WHERE key IS NOT NULL
),
parts AS (
  SELECT key, string_split_regex(key, '[:_,]') AS pr FROM keys
),
split AS (
  SELECT key,
         CASE WHEN len(pr) >= 4 THEN regexp_replace(pr[1], '^chr', '', 'i') END AS chrom,
         CASE WHEN len(pr) >= 4 AND regexp_full_match(pr[2], '[0-9]+') THEN try_cast(pr[2] AS BIGINT) END AS pos,
         CASE WHEN len(pr) >= 4 THEN pr[3] END AS ref,
         CASE WHEN len(pr) >= 4 THEN pr[4] END AS alt,
         CASE WHEN len(pr) >= 5 THEN pr[5] END AS counted
  FROM parts
)"""

SPLIT_VARIANT_IDS_SQL = _with(KEYS_CTE) + """
SELECT * FROM split"""

NORMALIZE_VARIANT_IDS_SQL = _with(KEYS_CTE) + """
SELECT key,
       chrom || '_' || pos || '_' || upper(ref) || '_' || upper(alt) AS canonical,
       chrom || ':' || pos || ':' || upper(ref) || ':' || upper(alt) AS colon_style,
       'chr' || chrom || '_' || pos || '_' || upper(ref) || '_' || upper(alt) AS chr_style
FROM split"""

INGEST_LOCUS_LIST_SQL = _with(LOCI_CTE) + """
SELECT * FROM loci"""

INGEST_PANEL_SQL = _with(PANEL_CTE) + """
SELECT variant_id, chrom, pos, ref, alt, dosages, n_called,
       n_called / (SELECT count(*) FROM panel_samples)::DOUBLE AS call_rate, alt_freq, maf
FROM panel"""

FILTER_MAF_SQL = _with(PANEL_CTE) + """
SELECT variant_id, maf FROM panel WHERE maf >= 0.001"""

EXTRACT_LOCI_CTE = """
extracted AS (
  SELECT l.locus_id, 'sumstats' AS source, s.variant_id, s.pos
  FROM sumstats s JOIN loci l
    ON s.study_id = l.study_id AND s.chrom = l.chrom AND s.pos BETWEEN l.start AND l."end"
  UNION ALL
  SELECT l.locus_id, 'panel' AS source, p.variant_id, p.pos
  FROM panel p JOIN loci l ON p.chrom = l.chrom AND p.pos BETWEEN l.start AND l."end"
)"""

EXTRACT_LOCI_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, EXTRACT_LOCI_CTE) + """
SELECT * FROM extracted"""

MATCH_VARIANTS_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, EXTRACT_LOCI_CTE) + """
SELECT DISTINCT s.locus_id, s.variant_id, s.pos
FROM extracted s JOIN extracted p
  ON s.locus_id = p.locus_id AND s.variant_id = p.variant_id
 AND s.source = 'sumstats' AND p.source = 'panel'"""

KEEP_SHARED_VARIANTS_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, EXTRACT_LOCI_CTE) + """,
shared AS (
  SELECT DISTINCT s.locus_id, s.variant_id FROM extracted s JOIN extracted p
    ON s.locus_id = p.locus_id AND s.variant_id = p.variant_id
   AND s.source = 'sumstats' AND p.source = 'panel'
)
SELECT e.locus_id, e.source, e.variant_id FROM extracted e
WHERE (e.locus_id, e.variant_id) IN (SELECT locus_id, variant_id FROM shared)"""

LOCUS_VARIANTS_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE) + """
SELECT * FROM locus_variants"""

HARMONIZE_ALLELES_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE) + """,
cut AS (
  SELECT l.locus_id, s.* FROM sumstats s JOIN loci l
    ON s.study_id = l.study_id AND s.chrom = l.chrom AND s.pos BETWEEN l.start AND l."end"
),
m AS (
  SELECT c.locus_id, p.variant_id,
         NOT (c.ref = p.ref AND c.alt = p.alt) AS swapped,
         CASE WHEN c.ref = p.ref AND c.alt = p.alt THEN c.beta ELSE -c.beta END AS beta,
         CASE WHEN c.ref = p.ref AND c.alt = p.alt THEN c.z ELSE -c.z END AS z,
         CASE WHEN c.ref = p.ref AND c.alt = p.alt THEN c.maf ELSE 1 - c.maf END AS maf
  FROM cut c JOIN panel p
    ON c.chrom = p.chrom AND c.pos = p.pos
   AND least(c.ref, c.alt) = least(p.ref, p.alt) AND greatest(c.ref, c.alt) = greatest(p.ref, p.alt)
  WHERE p.maf >= 0.001
)
SELECT locus_id, variant_id, swapped, beta, z, maf FROM (
  SELECT *, row_number() OVER (PARTITION BY locus_id, variant_id ORDER BY swapped) AS rn FROM m)
WHERE rn = 1"""

FLIP_ALLELES_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE) + """
SELECT v.locus_id, v.variant_id, (v.ref <> p.ref OR v.alt <> p.alt) AS flipped,
       CASE WHEN v.ref <> p.ref OR v.alt <> p.alt THEN -v.z ELSE v.z END AS z_flipped
FROM locus_variants v JOIN panel p
  ON v.chrom = p.chrom AND v.pos = p.pos
 AND least(v.ref, v.alt) = least(p.ref, p.alt) AND greatest(v.ref, v.alt) = greatest(p.ref, p.alt)"""

TOP_BY_ABS_Z_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE) + """
SELECT locus_id, rank, variant_id, z FROM (
  SELECT locus_id, variant_id, z,
         row_number() OVER (PARTITION BY locus_id ORDER BY abs(z) DESC, idx)::INTEGER AS rank
  FROM locus_variants WHERE z IS NOT NULL) WHERE rank <= 2"""

LEAD_LD_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LEAD_LD_CTE) + """
SELECT * FROM lead_ld"""

ATTACH_LEAD_LD_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                           LEAD_LD_CTE) + """
SELECT v.locus_id, v.variant_id, ll.r_lead, ll.R2
FROM locus_variants v LEFT JOIN lead_ld ll USING (locus_id, variant_id)"""

LD_MATRIX_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE) + f""",
mem AS (
  SELECT v.locus_id, v.variant_id, v.idx, p.dosages FROM locus_variants v JOIN panel p USING (variant_id)
)
SELECT a.locus_id, a.variant_id AS id_a, b.variant_id AS id_b,
       CASE WHEN a.variant_id = b.variant_id AND r IS NOT NULL THEN 1.0 ELSE r END AS r
FROM mem a JOIN mem b ON a.locus_id = b.locus_id,
     LATERAL (SELECT {_pearson('a.dosages', 'b.dosages')} AS r)"""

QC_LOCI_FROM_PANEL_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                               LEAD_LD_CTE, QC_CTE) + """
SELECT locus_id, variant_id, idx, z, r_lead, R2, r_mean AS r, t_dentist_s, nlog10p_dentist_s,
       CASE WHEN nlog10p_dentist_s > 1e-4 AND R2 > 0.6 THEN 1 ELSE 0 END AS dentist_outlier
FROM qc"""

OUTLIER_COUNTS_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                           LEAD_LD_CTE, QC_CTE) + """
SELECT locus_id, count(*) AS n_variants, count(t_dentist_s) AS n_tested,
       count(*) FILTER (WHERE nlog10p_dentist_s > 1e-4 AND R2 > 0.6) AS n_outliers
FROM qc GROUP BY locus_id"""

DENTIST_PER_VARIANT_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                                LEAD_LD_CTE, QC_CTE) + f""",
pv AS (
  SELECT locus_id, variant_id, R2,
    CASE WHEN is_lead OR z IS NULL OR r_lead IS NULL OR z_lead IS NULL THEN NULL
         WHEN abs(1 - r_lead * r_lead) < 1e-12 THEN
              CASE WHEN abs((z - r_lead * z_lead) ^ 2) < 1e-12 THEN NULL ELSE 'inf'::DOUBLE END
         ELSE (z - r_lead * z_lead) ^ 2 / (1 - r_lead * r_lead) END AS t_dentist_s
  FROM ctx
)
SELECT locus_id, variant_id, t_dentist_s, score,
       CASE WHEN score > 4 AND R2 > 0.6 THEN 1 ELSE 0 END AS dentist_outlier
FROM (SELECT *, {oracle_nlog10p_sql('t_dentist_s')} AS score FROM pv)"""

LIFTOVER_VARIANTS_SQL = """
WITH pts AS (
  SELECT DISTINCT chrom, pos FROM (SELECT chrom, pos FROM study_loci
                                   UNION ALL SELECT chrom, pos FROM panel_variants)
  WHERE chrom IS NOT NULL AND pos IS NOT NULL
)
SELECT p.chrom, p.pos, c.dst_chrom,
       CASE WHEN c.strand = '-' THEN c.dst_start + (c.src_end - 1 - (p.pos - 1)) + 1
            ELSE c.dst_start + (p.pos - 1 - c.src_start) + 1 END AS dst_pos,
       CASE WHEN c.chain_id IS NULL THEN NULL ELSE c.strand = '-' END AS reversed
FROM pts p LEFT JOIN liftover_chain c
  ON c.src_chrom = p.chrom AND p.pos - 1 >= c.src_start AND p.pos - 1 < c.src_end"""

SYMMETRIZE_LD_SQL = """
SELECT i, j, r FROM ld_store
UNION ALL SELECT j AS i, i AS j, r FROM ld_store WHERE i < j"""

STORE_MEMBERS_CTE = """
store_vars AS (
  SELECT i.idx, c.src_chrom AS chrom,
         CASE WHEN c.strand = '-' THEN c.src_end - 1 - (i.position - 1 - c.dst_start)
              ELSE c.src_start + (i.position - 1 - c.dst_start) END + 1 AS pos,
         CASE WHEN c.strand = '-' THEN reverse(translate(upper(i.alleles[1]), 'ACGTacgt', 'TGCAtgca'))
              ELSE upper(i.alleles[1]) END AS ref,
         CASE WHEN c.strand = '-' THEN reverse(translate(upper(i.alleles[2]), 'ACGTacgt', 'TGCAtgca'))
              ELSE upper(i.alleles[2]) END AS alt
  FROM ld_index i JOIN liftover_chain c
    ON c.dst_chrom = regexp_replace(i.contig, '^chr', '', 'i')
   AND i.position - 1 >= c.dst_start AND i.position - 1 < c.dst_start + (c.src_end - c.src_start)
),
members AS (
  SELECT l.locus_id, v.idx, v.chrom || '_' || v.pos || '_' || v.ref || '_' || v.alt AS variant_id
  FROM store_vars v JOIN loci l ON v.chrom = l.chrom AND v.pos BETWEEN l.start AND l."end"
)"""

SLICE_LD_STORE_SQL = _with(LOCI_CTE, STORE_MEMBERS_CTE) + """,
pairs AS (
  SELECT a.locus_id, a.variant_id AS id_a, b.variant_id AS id_b, s.r
  FROM ld_store s JOIN members a ON a.idx = s.i JOIN members b ON b.idx = s.j AND b.locus_id = a.locus_id
  WHERE s.i < s.j
)
SELECT * FROM pairs
UNION ALL SELECT locus_id, id_b, id_a, r FROM pairs
UNION ALL SELECT locus_id, variant_id, variant_id, 1.0 FROM members"""

COMMON_VARIANTS_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, STORE_MEMBERS_CTE) + """
SELECT l.locus_id, s.variant_id
FROM sumstats s JOIN loci l
  ON s.study_id = l.study_id AND s.chrom = l.chrom AND s.pos BETWEEN l.start AND l."end"
INTERSECT
SELECT locus_id, variant_id FROM members"""

# Banded pairwise LD among the locus variants, and its lead pairs.
PAIR_SUBSET_CTE = f"""
subset AS (
  SELECT p.variant_id, p.chrom, p.pos, p.dosages FROM panel p
  WHERE p.variant_id IN (SELECT variant_id FROM locus_variants)
),
pairs AS (
  SELECT a.variant_id AS id_a, b.variant_id AS id_b, r * r AS R2
  FROM subset a JOIN subset b
    ON a.chrom = b.chrom AND a.variant_id < b.variant_id AND abs(a.pos - b.pos) <= 1000000,
       LATERAL (SELECT {_pearson('a.dosages', 'b.dosages')} AS r)
  WHERE r IS NOT NULL
)"""

PAIRWISE_LD_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                        PAIR_SUBSET_CTE) + """
SELECT id_a, id_b, R2 FROM pairs WHERE R2 >= 0.2"""

FILTER_LEAD_PAIRS_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                              PAIR_SUBSET_CTE) + """
SELECT l.locus_id, p.id_b AS variant_id, p.R2 FROM pairs p JOIN loci l ON p.id_a = l.lead_id
UNION ALL
SELECT l.locus_id, p.id_a AS variant_id, p.R2 FROM pairs p JOIN loci l ON p.id_b = l.lead_id"""

# Planted-fault scenarios.
FLIP_RANKED_VARIANT_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE,
                                LOCUS_VARIANTS_CTE) + """,
by_abs_z AS (
  SELECT *, row_number() OVER (PARTITION BY locus_id ORDER BY abs(z) DESC, idx) AS rn
  FROM locus_variants WHERE z IS NOT NULL
),
second AS (SELECT locus_id, abs(z) AS a2 FROM by_abs_z WHERE rn = 2)
SELECT 'flip1' AS scenario, locus_id, variant_id,
       CASE WHEN rn = 1 THEN -z ELSE z END AS z, rn = 1 AS ExpectedOutlier
FROM by_abs_z
UNION ALL
SELECT 'flip2', r.locus_id, r.variant_id,
       CASE WHEN abs(r.z) = s.a2 THEN -r.z ELSE r.z END, coalesce(abs(r.z) = s.a2, false)
FROM by_abs_z r LEFT JOIN second s USING (locus_id)"""

DUPLICATE_LEAD_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE) + """,
lead AS (
  SELECT v.locus_id, v.variant_id AS lead_id, abs(v.z) AS az, v.z
  FROM locus_variants v JOIN loci l ON l.locus_id = v.locus_id AND l.lead_id = v.variant_id
),
sizes AS (SELECT locus_id, count(*)::INTEGER AS n FROM locus_variants GROUP BY locus_id)
SELECT v.locus_id, v.variant_id, v.idx, v.z, coalesce(abs(v.z) = d.az, false) AS DuplicatedLead
FROM locus_variants v JOIN lead d USING (locus_id)
UNION ALL
SELECT d.locus_id, d.lead_id || '_dup', s.n, d.z, coalesce(d.az = d.az, false)
FROM lead d JOIN sizes s USING (locus_id)"""

# DENTIST-S in the locus-mean modes other than the production one: the lead row is scored.
MEAN_MODE_CTE = """
mm AS (
  SELECT locus_id, variant_id, R2,
    CASE WHEN z IS NULL OR r_mean IS NULL OR z_lead IS NULL THEN NULL
         WHEN abs(1 - r_mean * r_mean) < 1e-12 THEN
              CASE WHEN abs((z - r_mean * z_lead) ^ 2) < 1e-12 THEN NULL ELSE 'inf'::DOUBLE END
         ELSE (z - r_mean * z_lead) ^ 2 / (1 - r_mean * r_mean) END AS t_dentist_s
  FROM ctx
)"""

# 1 - exp(-t) without cancellation for small t.
_ONE_MINUS_EXP = ("CASE WHEN t_dentist_s < 1e-5 THEN t_dentist_s * (1 - t_dentist_s / 2 "
                  "+ t_dentist_s * t_dentist_s / 6) ELSE 1 - exp(-t_dentist_s) END")

DENTIST_EXP_SCORE_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                              LEAD_LD_CTE, QC_CTE, MEAN_MODE_CTE) + f"""
SELECT locus_id, variant_id, t_dentist_s, score,
       CASE WHEN score > 1 AND R2 > 0.6 THEN 1 ELSE 0 END AS dentist_outlier
FROM (SELECT *, CASE WHEN t_dentist_s IS NULL THEN NULL
                     WHEN t_dentist_s = 0 THEN 'inf'::DOUBLE
                     WHEN isinf(t_dentist_s) THEN 0.0
                     ELSE -log10({_ONE_MINUS_EXP}) + 0.0 END AS score FROM mm)"""

DENTIST_R_BATCH_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                            LEAD_LD_CTE, QC_CTE, MEAN_MODE_CTE) + f"""
SELECT locus_id, variant_id, t_dentist_s, score,
       CASE WHEN score > 1e-4 AND R2 > 0.6 THEN 1 ELSE 0 END AS dentist_outlier
FROM (SELECT *, -pow(10, -{oracle_nlog10p_sql('t_dentist_s')}) AS score FROM mm)"""

DENTIST_LEGACY_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                           LEAD_LD_CTE, QC_CTE, MEAN_MODE_CTE) + """
SELECT locus_id, variant_id, t_dentist_s, NULL::DOUBLE AS score,
       CASE WHEN t_dentist_s < 1e-4 AND R2 > 0.6 THEN 1 ELSE 0 END AS dentist_outlier
FROM mm"""

# One effect, fixed prior variance 0.2, no LD: normalised Bayes factors per locus.
SINGLE_EFFECT_PIP_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE,
                              LOCUS_VARIANTS_CTE) + """,
se1 AS (
  SELECT v.locus_id, v.variant_id,
         l.n_sample * v.z * v.z / (2.0 * (l.n_sample + 5.0)) - 0.5 * ln((l.n_sample + 5.0) * 0.2)
           AS lbf
  FROM locus_variants v JOIN loci l USING (locus_id)
  WHERE v.z IS NOT NULL AND l.n_sample IS NOT NULL
),
se2 AS (
  SELECT *, lbf - ln(count(*) OVER (PARTITION BY locus_id)) AS lp FROM se1
),
se3 AS (
  SELECT *, exp(lp - max(lp) OVER (PARTITION BY locus_id)) AS e FROM se2
)
SELECT locus_id, variant_id, lbf, e / sum(e) OVER (PARTITION BY locus_id) AS pip FROM se3"""

# Per-locus counts at each stage.
SHAPE_CTE = f"""
mem AS (
  SELECT v.locus_id, v.variant_id, p.dosages FROM locus_variants v JOIN panel p USING (variant_id)
),
ld AS (
  SELECT a.locus_id, a.variant_id AS id_a, b.variant_id AS id_b,
         CASE WHEN a.variant_id = b.variant_id AND r IS NOT NULL THEN 1.0 ELSE r END AS r
  FROM mem a JOIN mem b ON a.locus_id = b.locus_id,
       LATERAL (SELECT {_pearson('a.dosages', 'b.dosages')} AS r)
),
shape AS (
  SELECT l.locus_id, l.study_id,
    (SELECT count(*) FROM sumstats s WHERE s.study_id = l.study_id AND s.chrom = l.chrom
       AND s.pos BETWEEN l.start AND l."end") AS n_sumstats,
    (SELECT count(*) FROM panel p WHERE p.chrom = l.chrom AND p.pos BETWEEN l.start AND l."end")
       AS n_panel,
    (SELECT count(*) FROM locus_variants v WHERE v.locus_id = l.locus_id) AS n_matched,
    (SELECT count(DISTINCT id_a) FROM ld WHERE ld.locus_id = l.locus_id) AS n_ld,
    coalesce((SELECT bool_or(v.variant_id = l.lead_id) FROM locus_variants v
              WHERE v.locus_id = l.locus_id), false) AS lead_matched
  FROM loci l
),
finite AS (
  SELECT v.locus_id,
         bool_or(v.z IS NULL) AS z_has_null,
         bool_or(coalesce(isinf(v.z), false)) AS z_has_inf,
         coalesce((SELECT bool_or(r IS NULL) FROM ld WHERE ld.locus_id = v.locus_id), false)
           AS ld_has_null,
         coalesce((SELECT bool_or(coalesce(isinf(r), false)) FROM ld
                   WHERE ld.locus_id = v.locus_id), false) AS ld_has_inf
  FROM locus_variants v GROUP BY v.locus_id
)"""

SHAPE_REPORT_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                         SHAPE_CTE) + """
SELECT locus_id, n_sumstats, n_panel, n_matched, n_ld, n_ld = n_matched AS agree, lead_matched
FROM shape"""

FINITE_REPORT_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                          SHAPE_CTE) + """
SELECT * FROM finite"""

STUDY_QC_SUMMARY_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                             SHAPE_CTE, LEAD_LD_CTE, QC_CTE) + """,
outl AS (
  SELECT locus_id, count(*) FILTER (WHERE nlog10p_dentist_s > 1e-4 AND R2 > 0.6) AS n_out
  FROM qc GROUP BY locus_id
),
per_locus AS (
  SELECT s.study_id, s.locus_id, s.n_matched, s.lead_matched,
         coalesce(f.z_has_null OR f.z_has_inf OR f.ld_has_null OR f.ld_has_inf, false) AS nonfinite,
         o.n_out
  FROM shape s LEFT JOIN finite f USING (locus_id) LEFT JOIN outl o USING (locus_id)
)
SELECT study_id, count(*) AS n_loci, count(*) FILTER (WHERE NOT lead_matched) AS n_no_lead,
       count(*) FILTER (WHERE nonfinite) AS n_nonfinite, coalesce(sum(n_out), 0)::BIGINT AS n_outliers,
       quantile_disc(n_matched, 0.5) AS median_matched
FROM per_locus GROUP BY study_id"""

# The QC table as written to per-locus files and read back.
WRITE_LOCUS_TABLES_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE,
                               LEAD_LD_CTE, QC_CTE) + """
SELECT locus_id, variant_id, idx + 1 AS file_line, t_dentist_s,
       CASE WHEN nlog10p_dentist_s > 1e-4 AND R2 > 0.6 THEN 1 ELSE 0 END AS dentist_outlier
FROM qc"""

# Each locus's LD matrix as row arrays in idx order.
LD_ROWS_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, PANEL_CTE, LOCUS_VARIANTS_CTE) + f""",
mem AS (
  SELECT v.locus_id, v.variant_id, v.idx, p.dosages FROM locus_variants v JOIN panel p USING (variant_id)
),
pairs AS (
  SELECT a.locus_id, a.idx, a.variant_id, b.idx AS idx_b,
         CASE WHEN a.variant_id = b.variant_id AND r IS NOT NULL THEN 1.0 ELSE r END AS r
  FROM mem a JOIN mem b ON a.locus_id = b.locus_id,
       LATERAL (SELECT {_pearson('a.dosages', 'b.dosages')} AS r)
)
SELECT locus_id, idx, variant_id, list(r ORDER BY idx_b) AS r
FROM pairs GROUP BY locus_id, idx, variant_id"""

# Store LD cut to the variants shared with the study's sumstats: p x p rows, absent pairs 0.
SUBSET_LD_SQL = _with(CANONICAL_SUMSTATS_CTE, LOCI_CTE, STORE_MEMBERS_CTE) + """,
shared AS (
  SELECT l.locus_id, s.variant_id
  FROM sumstats s JOIN loci l
    ON s.study_id = l.study_id AND s.chrom = l.chrom AND s.pos BETWEEN l.start AND l."end"
  INTERSECT
  SELECT locus_id, variant_id FROM members
),
m AS (SELECT DISTINCT m.locus_id, m.variant_id, m.idx FROM members m
      JOIN shared USING (locus_id, variant_id)),
stored AS (
  SELECT a.locus_id, a.variant_id AS id_a, b.variant_id AS id_b, s.r
  FROM ld_store s JOIN m a ON a.idx = s.i JOIN m b ON b.idx = s.j AND b.locus_id = a.locus_id
  WHERE s.i < s.j
),
both_orders AS (SELECT * FROM stored UNION ALL SELECT locus_id, id_b, id_a, r FROM stored)
SELECT a.locus_id, a.variant_id AS id_a, b.variant_id AS id_b,
       CASE WHEN a.variant_id = b.variant_id THEN 1.0 ELSE coalesce(o.r, 0.0) END AS r
FROM shared a JOIN shared b ON a.locus_id = b.locus_id
LEFT JOIN both_orders o ON o.locus_id = a.locus_id AND o.id_a = a.variant_id AND o.id_b = b.variant_id"""
