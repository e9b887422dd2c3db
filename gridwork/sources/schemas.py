"""Fixed schemas of the eight racing datasets as they are delivered.

Ids are 64-bit. Lap and pit-stop times, durations and qualifying session times
stay text, exactly as delivered.
"""

CIRCUITS = ("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt INT, url STRING")
RACES = ("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
         "time STRING, url STRING")
CONSTRUCTORS = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
DRIVERS = ("driverId BIGINT, driverRef STRING, number INT, code STRING, "
           "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING")
RESULTS = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
           "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
           "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
           "fastestLapSpeed FLOAT, statusId INT")
PIT_STOPS = ("raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
             "milliseconds INT")
LAP_TIMES = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
QUALIFYING = ("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
              "position INT, q1 STRING, q2 STRING, q3 STRING")
