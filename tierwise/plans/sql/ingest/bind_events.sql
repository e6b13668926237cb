SELECT * FROM warehouse_uses
