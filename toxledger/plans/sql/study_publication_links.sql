-- uses: publication_rows
SELECT study_id, arg_min(related_id, row_no) AS pmid_or_doi FROM publication_rows GROUP BY study_id
