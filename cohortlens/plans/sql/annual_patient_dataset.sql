-- uses: annual
SELECT * FROM annual
