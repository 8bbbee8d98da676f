"""Nine wide-format input records and the two expected reports, calculated by hand.

The data covers every alert label, dropped leading windows, retained trailing windows, values equal
to a threshold, and values that exceed a threshold only before rounding.
"""

DATASET_CSV = """\
ts,server_id,cpu_pct,mem_pct,net_in,net_out,disk_io
20:54:00,s1,95.0,80.0,5000.0,10.0,5000.0
20:54:10,s1,93.0,70.0,4000.0,10.0,4600.0
20:54:20,s1,90.0,60.5,4672.75,10.0,100.0
20:54:30,s1,50.0,90.0,100.0,10.0,100.0
20:54:40,s1,10.0,90.0,100.0,10.0,4519.4
20:54:00,s2,90.73,77.73,4672.74,10.0,4519.4
20:54:25,s2,90.738,77.5,4672.744,10.0,4519.5
20:54:30,s2,20.0,20.0,1.0,10.0,1.0
20:54:00,s3,99.0,99.0,9000.0,10.0,1.0
"""

EXPECTED_REPORTS = {
    "cpu_mem": """\
server_id,window_start,window_end,avg_cpu,avg_mem,alert
s1,20:54:00,20:54:30,92.67,70.17,CPU spike suspected
s1,20:54:10,20:54:40,77.67,73.50,""
s1,20:54:20,20:54:50,50.00,80.17,Memory saturation suspected
s1,20:54:30,20:55:00,30.00,90.00,Memory saturation suspected
s1,20:54:40,20:55:10,10.00,90.00,Memory saturation suspected
s2,20:54:00,20:54:30,90.73,77.62,""
s2,20:54:10,20:54:40,55.37,48.75,""
s2,20:54:20,20:54:50,55.37,48.75,""
s2,20:54:30,20:55:00,20.00,20.00,""
s3,20:54:00,20:54:30,99.00,99.00,High CPU + Memory stress
""",
    "net_disk": """\
server_id,window_start,window_end,max_net_in,max_disk_io,alert
s1,20:54:00,20:54:30,5000.00,5000.00,Network flood + Disk thrash suspected
s1,20:54:10,20:54:40,4672.75,4600.00,Network flood + Disk thrash suspected
s1,20:54:20,20:54:50,4672.75,4519.40,Possible DDoS
s1,20:54:30,20:55:00,100.00,4519.40,""
s1,20:54:40,20:55:10,100.00,4519.40,""
s2,20:54:00,20:54:30,4672.74,4519.50,Disk thrash suspected
s2,20:54:10,20:54:40,4672.74,4519.50,Disk thrash suspected
s2,20:54:20,20:54:50,4672.74,4519.50,Disk thrash suspected
s2,20:54:30,20:55:00,1.00,1.00,""
s3,20:54:00,20:54:30,9000.00,1.00,Possible DDoS
""",
}
