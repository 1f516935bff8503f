-- uses: reversal_pairs
SELECT * FROM reversal_pairs
