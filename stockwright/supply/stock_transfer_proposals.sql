-- uses: plant_positions
WITH queued AS (
    SELECT material, plant, stock_qty - reserved_qty AS balance,
           sum(abs(balance)) OVER (PARTITION BY material, balance > 0
                                   ORDER BY abs(balance) DESC, plant) AS upto
    FROM plant_positions WHERE plant IS NOT NULL
)
SELECT material, giver.plant AS from_plant, taker.plant AS to_plant,
       least(giver.upto, taker.upto)
           - greatest(giver.upto - giver.balance, taker.upto + taker.balance) AS transfer_qty
FROM queued giver JOIN queued taker USING (material)
WHERE giver.balance > 0 AND taker.balance < 0 AND transfer_qty > 0
