-- An expression: the two-sided normal p-value of a column z, from a series near 0 and a continued
-- fraction in the tails.
CASE WHEN z = 0 THEN 1
     WHEN abs(z) < 3 THEN 1 - list_sum(
         [exp((k + 0.5) * ln(z * z / 2) - z * z / 2 - lgamma(k + 1.5)) FOR k IN range(60)])
     WHEN z IS NOT NULL THEN sqrt(2 / pi()) * exp(-z * z / 2)
         / list_reduce(range(200, 0, -1)::DOUBLE[], lambda tail, k: abs(z) + k / tail)
END
