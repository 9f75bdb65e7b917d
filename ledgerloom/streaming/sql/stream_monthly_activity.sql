SELECT * FROM monthly_activity_job
