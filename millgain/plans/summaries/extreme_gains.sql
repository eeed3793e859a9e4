-- uses: mill_gain
SELECT n_molino, side,
       row_number() OVER (
           PARTITION BY n_molino, side ORDER BY round(if(side = 'best', -gain, gain), 6), slot
       )::INTEGER AS place,
       slot, caso, baseline, gain
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM mill_gain)
QUALIFY place <= 10
