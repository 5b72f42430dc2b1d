-- The mean of "amount", rounded half away from zero in integer arithmetic.
sign(sum(amount))
* ((floor(abs(sum(amount)) * 200)::HUGEINT + count(amount)) // nullif(2 * count(amount), 0))
/ 100
