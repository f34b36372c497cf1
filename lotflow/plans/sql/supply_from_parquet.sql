SELECT * FROM supply_lots
