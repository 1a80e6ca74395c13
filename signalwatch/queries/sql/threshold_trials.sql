-- Every labelled epoch beside every candidate threshold.
SELECT *, (10 + step) / 200 AS threshold
FROM (SELECT *, unnest(range(180))::INT AS step FROM {labelled_epochs})
