SELECT * FROM ${scorecard}
