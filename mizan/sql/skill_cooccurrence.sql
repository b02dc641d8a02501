-- Top skill pairs sharing at least five jobs, with the distinct emirates of the first skill's tags.
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS cooccurrence_count,
       count(DISTINCT a.emirate) AS emirate_spread
FROM job_skills a JOIN job_skills b ON a.job_id = b.job_id AND a.skill < b.skill
WHERE a.skill IS NOT NULL AND b.skill IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
ORDER BY cooccurrence_count DESC, skill_a, skill_b
LIMIT 200
