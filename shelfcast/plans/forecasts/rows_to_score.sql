-- The feature rows that the models are applied to, unless a statement substitutes others.
SELECT * FROM asked_day_features
