-- uses: weekly_plans
SELECT * FROM weekly_plans WHERE whole
