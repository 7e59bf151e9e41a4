SELECT * FROM past_outcomes
