-- uses: pending_isbns
SELECT DISTINCT isbn FROM pending_isbns WHERE isbn IS NOT NULL
