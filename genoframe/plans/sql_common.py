"""Shared pieces of the reference SQL that states what each job returns.

The SQL is DuckDB's dialect over the raw tables registered as views under
their own names. It uses the plain definitions (``EXISTS``, whole-chromosome
strings, generated windows) and shares no algorithm with the Spark jobs.
"""

# Valid BED6 lines of one lines table, as a CTE body; {table} names the table.
BED6_RECORDS_SQL = """
SELECT bed_path, line_no, f[1] AS chrom,
       TRY_CAST(f[2] AS BIGINT) AS start_pos, TRY_CAST(f[3] AS BIGINT) AS end_pos,
       f[4] AS name, TRY_CAST(f[5] AS BIGINT) AS score, f[6] AS strand
FROM (SELECT bed_path, line_no, string_split(line, chr(9)) AS f FROM {table})
WHERE len(f) >= 6
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""

# Valid region (BED3) lines of one lines table, as a CTE body.
REGION_RECORDS_SQL = """
SELECT bed_path, line_no, f[1] AS chrom,
       TRY_CAST(f[2] AS BIGINT) AS start_pos, TRY_CAST(f[3] AS BIGINT) AS end_pos
FROM (SELECT bed_path, line_no, string_split(line, chr(9)) AS f FROM {table})
WHERE len(f) >= 3
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""

# The default chromosome names as a SQL list.
DEFAULT_CHROMOSOMES_SQL = (
    "("
    + ", ".join(f"'chr{i}'" for i in list(range(1, 23)) + ["X", "Y"])
    + ")"
)

# Whole lower-case chromosome sequences of the default chromosomes, as a CTE body.
CHROMOSOME_SEQUENCES_SQL = f"""
SELECT chrom, lower(string_agg(line, '' ORDER BY line_no)) AS seq
FROM (SELECT regexp_replace(file_name, '\\.fa$', '') AS chrom, line_no, line FROM genome_fasta
      WHERE regexp_replace(file_name, '\\.fa$', '') IN {DEFAULT_CHROMOSOMES_SQL}
        AND file_name LIKE '%.fa' AND NOT contains(line, '>'))
GROUP BY chrom
"""

# Kept read lines per sample (marker lines dropped), as a CTE body.
SEQUENCE_LINES_SQL = """
SELECT regexp_replace(file_name, '\\.fa$', '') AS sample_id, line_no, line
FROM sample_reads
WHERE NOT regexp_matches(line, '^(?:[@+;!~]|[\\x00-\\x20]*>)')
"""

# Short kept read lines cut into 11-mers per sample, as a CTE body.
SHORT_READ_KMERS_SQL = f"""
SELECT sample_id, substr(s, i, 11) AS kmer
FROM (SELECT sample_id, upper(line) AS s,
             unnest(generate_series(1, greatest(length(line) - 10, 1))) AS i
      FROM ({SEQUENCE_LINES_SQL}) WHERE length(line) BETWEEN 1 AND 150)
"""

# Per-sample 11-mer counts of short kept read lines, as a CTE body.
SHORT_READ_KMER_COUNTS_SQL = f"""
SELECT sample_id, kmer, count(*)::BIGINT AS n FROM ({SHORT_READ_KMERS_SQL}) GROUP BY sample_id, kmer
"""
