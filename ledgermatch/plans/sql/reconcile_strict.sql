-- uses: strict_status
SELECT * FROM strict_status
