"""Column groups, keys and defaults of the shot data model."""

from __future__ import annotations

import datetime as dt

# Default report / job time. Jobs never read the wall clock; they take ``as_of``.
DEFAULT_AS_OF = dt.datetime(2026, 10, 1, 0, 0, 0)

# The eleven "fence" sensors of brand-W shots, in the order the sequential
# quantile fence visits them.
FENCE_COLS = [
    "Average_Back_Pressure",
    "Average_Screw_RPM",
    "Clamp_Close_Time",
    "Clamp_Open_Position",
    "Cushion_Position",
    "Cycle_Time",
    "Filling_Time",
    "Injection_Time",
    "Plasticizing_Position",
    "Plasticizing_Time",
    "Switch_Over_Position",
]

# Other process sensors of brand-W shots, in table order.
OTHER_PROCESS_COLS = [
    "Clamp_open_time",
    "Max_Back_Pressure",
    "Max_Injection_Pressure",
    "Max_Injection_Speed",
    "Max_Screw_RPM",
    "Max_Switch_Over_Pressure",
]

BARREL_COLS = [f"Barrel_Temperature_{i}" for i in range(1, 8)]

# Columns the cleaning step drops (mould temperatures, hopper, cavity, NG mark).
DROPPED_SENSOR_COLS = [f"Mold_Temperature_{i}" for i in range(1, 13)] + [
    "Hopper_Temperature",
    "Cavity",
    "NGmark",
]

ID_COLS = ["idx", "Machine_Name", "Additional_Info_1", "Additional_Info_2", "Shot_Number", "TimeStamp"]

PROCESS_COLS = FENCE_COLS + OTHER_PROCESS_COLS + BARREL_COLS

# All double columns of the raw shot table, in table order.
ALL_DOUBLE_COLS = PROCESS_COLS + DROPPED_SENSOR_COLS

RAW_SHOT_COLS = ID_COLS + ALL_DOUBLE_COLS + ["factory"]
CLEAN_SHOT_COLS = ID_COLS + PROCESS_COLS + ["factory"]

# Unique key of a landed shot in the raw and cleaned zones.
SHOT_KEY = [
    "factory",
    "TimeStamp",
    "Additional_Info_1",
    "Machine_Name",
    "Filling_Time",
    "Injection_Time",
    "Barrel_Temperature_1",
    "Max_Injection_Speed",
    "Cushion_Position",
    "Plasticizing_Time",
]

# Group key of per-machine operators that keep the raw machine name.
MACHINE_KEYS = ["factory", "Machine_Name"]

# Brand-D telemetry: measurement of shot points and its fields.
SHOT_MEASUREMENT = "InjMoldNet2"
D_SENSOR_COLS = [
    "All_Mold_Number",
    "Injection_Time",
    "Machine_Process_Time",
    "PV_Cooling_Time",
    "PV_Penalty_Neglect_Monitoring",
    "Product_Process_Time",
    "Reservation_Mold_Number",
    "Screw_Position",
    "Weighing_Speed",
]
D_FIELDS = ["idx"] + D_SENSOR_COLS

# Auxiliary devices beside brand-W machines and the fields they report.
PERIPHERAL_FIELDS = ["supply_temp", "return_temp", "flow_lpm", "dew_point", "hopper_temp", "air_flow"]
TCU_FIELDS = ["supply_temp", "return_temp", "flow_lpm"]
DRYER_FIELDS = ["dew_point", "hopper_temp", "air_flow"]

# Features of the stored detectors.
ONE_CLASS_FEATURES = ["Cycle_Time", "Cushion_Position"]
AUTOENCODER_FEATURES = ["Cycle_Time", "Cushion_Position", "Filling_Time", "Plasticizing_Time"]
DISTILL_FEATURES = FENCE_COLS + OTHER_PROCESS_COLS[1:] + BARREL_COLS
