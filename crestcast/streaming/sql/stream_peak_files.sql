-- uses: file_observations
SELECT * FROM file_observations
